-- uses: price_series
WITH yearly AS (
    SELECT symbol, year(date)::INT AS year, count(*) AS bars, arg_min(close, date) AS first_close,
           arg_max(close, date) AS last_close, stddev_samp(daily_return) * sqrt(252) AS volatility,
           avg(close * volume) AS mean_turnover
    FROM price_series GROUP BY 1, 2
), gains AS (
    SELECT *, last_close / coalesce(lag(last_close) OVER w, first_close) - 1 AS total_return
    FROM yearly WINDOW w AS (PARTITION BY symbol ORDER BY year)
)
SELECT symbol, year, bars, total_return, volatility, mean_turnover,
       rank() OVER (PARTITION BY year ORDER BY total_return DESC)::INT AS return_rank
FROM gains
