-- uses: clean_bars, discover_history_files
SELECT make_timestamp(epoch_us(landed_at))::DATE AS landing_day, exchange, count(DISTINCT file_id) AS files,
       count(*) AS rows_in, count(*) - count(symbol) AS rows_rejected, max(date) AS newest_date
FROM raw_bars
JOIN discover_history_files USING (file_id)
JOIN snapshot_files USING (file_id)
LEFT JOIN clean_bars USING (file_id, line_no)
GROUP BY 1, 2
