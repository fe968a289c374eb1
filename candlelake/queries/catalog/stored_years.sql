SELECT symbol, 'symbol=' || symbol || '/year=' || year(date) AS file_path,
       min(date) AS first_date, max(date) AS last_date, count(*) AS record_count
FROM stored_bars GROUP BY 1, 2
