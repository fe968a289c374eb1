-- uses: dedup_keep_last
SELECT symbol, date, close, volume, lag(date) OVER w AS previous_date, lag(close) OVER w AS previous_close,
       close / lag(close) OVER w - 1 AS daily_return
FROM dedup_keep_last
WINDOW w AS (PARTITION BY symbol ORDER BY date)
QUALIFY lead(date) OVER w IS NULL
