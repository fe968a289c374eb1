-- uses: located_series
SELECT exchange, date, count(*) AS members, avg(daily_return) AS mean_return,
       100 * product(1 + avg(daily_return)) OVER (PARTITION BY exchange ORDER BY date) AS level
FROM located_series WHERE bar_no > 1 GROUP BY exchange, date
