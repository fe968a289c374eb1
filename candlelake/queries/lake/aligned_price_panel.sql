-- uses: current_bars
WITH days AS (
    SELECT date, row_number() OVER (ORDER BY date) AS day_no FROM (SELECT DISTINCT date FROM current_bars)
), grid AS (
    SELECT symbol, date, day_no
    FROM (SELECT symbol, min(date) AS first_date, max(date) AS last_date FROM current_bars GROUP BY symbol)
    JOIN days ON date BETWEEN first_date AND last_date
)
SELECT grid.symbol, grid.date,
       if(grid.date = bar.date, open, close) AS open, if(grid.date = bar.date, high, close) AS high,
       if(grid.date = bar.date, low, close) AS low, close, if(grid.date = bar.date, volume, 0) AS volume,
       bar.date AS source_date, (grid.day_no - bar.day_no)::INT AS stale_days
FROM grid ASOF JOIN (SELECT * FROM current_bars JOIN days USING (date)) AS bar
     ON grid.symbol = bar.symbol AND grid.date >= bar.date
