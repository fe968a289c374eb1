-- uses: current_bars
WITH monthly AS (
    SELECT symbol, date_trunc('month', date)::DATE AS month, arg_max(close, date) AS close
    FROM current_bars GROUP BY 1, 2
), moves AS (
    SELECT m.symbol, m.month, m.close / past.close - 1 AS momentum, later.close / m.close - 1 AS next_return
    FROM monthly m
    JOIN monthly past ON past.symbol = m.symbol AND past.month = m.month - INTERVAL 6 MONTH
    LEFT JOIN monthly later ON later.symbol = m.symbol AND later.month = m.month + INTERVAL 1 MONTH
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY momentum, symbol) - 1 AS p,
           count(*) OVER (PARTITION BY month) AS n
    FROM moves
)
SELECT month, (5 * p // n + 1)::INT AS quintile, count(*) AS symbols, avg(momentum) AS mean_momentum,
       avg(next_return) AS mean_next_return
FROM ranked GROUP BY 1, 2
