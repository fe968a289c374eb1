-- uses: clean_bars, discover_history_files
SELECT clean_bars.*, exchange,
       row_number() OVER (PARTITION BY symbol, date
                          ORDER BY snapshot_date NULLS FIRST, path, line_no) AS version,
       count(*) OVER (PARTITION BY symbol, date) AS versions
FROM clean_bars JOIN discover_history_files USING (file_id)
