-- uses: current_bars
SELECT symbol, year(date)::INT AS year, 1::BIGINT AS files, count(*) AS bars, min(date) AS first_date,
       max(date) AS last_date, sum(volume) AS volume, arg_max(close, date) AS last_close
FROM current_bars GROUP BY 1, 2
