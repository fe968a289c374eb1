-- uses: crossover_signals, price_series
WITH gains AS (
    SELECT kind, direction, horizon, later.close / signal.close - 1 AS gain
    FROM (SELECT *, unnest([5, 20, 60]) AS horizon
          FROM crossover_signals JOIN price_series USING (symbol, date, close)) signal
    JOIN price_series later ON later.symbol = signal.symbol AND later.bar_no = signal.bar_no + horizon
)
SELECT kind, direction, horizon, count(*) AS signals, avg(gain) AS mean_return,
       median(gain) AS median_return, avg((gain > 0)::INT) AS share_up
FROM gains GROUP BY ALL
