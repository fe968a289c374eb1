-- uses: history_requests, enrich_bars
WITH RECURSIVE answers AS MATERIALIZED (
    SELECT request_id, enrich_bars.*, avg(close) OVER (w ROWS 19 PRECEDING) AS ma20,
           indicators, row_number() OVER w AS n
    FROM history_requests JOIN enrich_bars USING (symbol)
    WHERE date BETWEEN earliest AND latest
    WINDOW w AS (PARTITION BY request_id ORDER BY date)
), closes AS MATERIALIZED (
    SELECT request_id, n, close FROM answers WHERE indicators
), smoothed AS (
    SELECT *, 0e0 AS gain, 0e0 AS loss FROM closes WHERE n = 1
    UNION ALL
    SELECT c.*, (13 * gain + greatest(c.close - s.close, 0)) / 14,
           (13 * loss + greatest(s.close - c.close, 0)) / 14
    FROM smoothed s JOIN closes c ON c.request_id = s.request_id AND c.n = s.n + 1
)
SELECT request_id, symbol, date, coalesce(COLUMNS(* EXCLUDE (request_id, symbol, date, indicators, n)), 0)
FROM (SELECT answers.*, 100 * gain / nullif(gain + loss, 0) AS rsi14
      FROM answers JOIN smoothed USING (request_id, n))
UNION ALL
SELECT * EXCLUDE (ma20, indicators, n), NULL, NULL FROM answers WHERE NOT indicators
