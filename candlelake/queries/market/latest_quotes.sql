-- uses: located_series
SELECT symbol, exchange, date, open, high, low, close, volume, previous_close, daily_return,
       max(high) OVER weeks AS high_52w, min(low) OVER weeks AS low_52w,
       (max(date) OVER () - date)::INT AS days_behind
FROM located_series
WINDOW weeks AS (PARTITION BY symbol ORDER BY date RANGE INTERVAL 364 DAY PRECEDING)
QUALIFY date = max(date) OVER (PARTITION BY symbol)
