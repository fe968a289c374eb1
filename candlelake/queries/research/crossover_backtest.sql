-- uses: moving_averages
WITH steps AS (
    SELECT symbol, lead(close) OVER w / close AS growth, ma_50 - ma_200 > 1e-9 * close AS held,
           lag(ma_50 - ma_200 > 1e-9 * close) OVER w AS was_held
    FROM moving_averages WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, count(*) AS steps, count(*) FILTER (held) AS held_steps,
       count(*) FILTER (held AND was_held IS NOT TRUE) AS trades,
       coalesce(product(growth) FILTER (held) - 1, 0) AS strategy_return, product(growth) - 1 AS hold_return
FROM steps WHERE held IS NOT NULL AND growth IS NOT NULL GROUP BY symbol
