-- uses: current_bars
SELECT *, row_number() OVER by_date AS bar_no, lag(close) OVER by_date AS previous_close,
       close / lag(close) OVER by_date - 1 AS daily_return
FROM current_bars
WINDOW by_date AS (PARTITION BY symbol ORDER BY date)
