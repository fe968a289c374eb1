-- uses: current_bars
WITH steps AS (
    SELECT symbol, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS date_before, date AS date_after
    FROM current_bars
)
SELECT symbol, date_before, date_after, count(*) AS missing_days
FROM steps JOIN (SELECT DISTINCT date FROM current_bars) ON date > date_before AND date < date_after
GROUP BY ALL
