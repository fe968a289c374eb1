-- uses: history_requests, enrich_bars
SELECT enrich_bars.*
FROM enrich_bars
JOIN (SELECT symbol, min(earliest) AS earliest, max(latest) AS latest
      FROM history_requests GROUP BY symbol) USING (symbol)
WHERE date BETWEEN earliest AND latest
