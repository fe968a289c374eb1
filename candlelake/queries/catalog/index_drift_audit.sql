-- uses: stored_years
SELECT symbol, file_path,
       CASE WHEN i.symbol IS NULL THEN 'unindexed'
            WHEN s.symbol IS NULL THEN 'vanished'
            WHEN i.first_date = s.first_date AND i.last_date = s.last_date
                 AND i.record_count = s.record_count THEN 'current'
            ELSE 'stale' END AS state,
       i.record_count AS indexed_rows, s.record_count AS stored_rows
FROM symbol_index i FULL JOIN stored_years s USING (symbol, file_path)
