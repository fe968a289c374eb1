-- uses: current_bars, dedup_keep_last
SELECT symbol, median(delivered.close / kept.close) AS factor, count(*) AS shared_days,
       min(date) AS first_date, max(date) AS last_date
FROM current_bars kept JOIN dedup_keep_last delivered USING (symbol, date)
GROUP BY symbol
HAVING shared_days >= 20 AND (factor < 0.99 OR factor > 1.01)
