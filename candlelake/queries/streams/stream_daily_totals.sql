-- uses: dedup_keep_last
SELECT date, count(*) AS symbols, count(*) FILTER (close > open) AS up_bars,
       count(*) FILTER (close < open) AS down_bars, sum(volume) AS volume, sum(close * volume) AS turnover
FROM dedup_keep_last GROUP BY date
