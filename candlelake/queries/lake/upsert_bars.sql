-- uses: current_bars, dedup_keep_last
SELECT symbol, date, d.open, d.high, d.low, d.close, d.volume,
       CASE WHEN c.row_id IS NULL THEN 'inserted'
            WHEN [c.open, c.high, c.low, c.close, c.volume]
                 IS DISTINCT FROM [d.open, d.high, d.low, d.close, d.volume] THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM dedup_keep_last d LEFT JOIN current_bars c USING (symbol, date)
UNION ALL
SELECT symbol, date, open, high, low, close, volume, 'kept'
FROM current_bars ANTI JOIN dedup_keep_last USING (symbol, date)
