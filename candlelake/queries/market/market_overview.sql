-- uses: located_series
SELECT exchange, date, count(*) AS symbols,
       count(*) FILTER (close > previous_close) AS advancers,
       count(*) FILTER (close < previous_close) AS decliners,
       count(*) FILTER (close = previous_close) AS unchanged,
       sum(volume) AS volume, sum(close * volume) AS turnover
FROM located_series GROUP BY exchange, date
