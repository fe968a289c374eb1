-- uses: current_bars
SELECT symbol, timeframe, date_trunc(timeframe, date)::DATE AS period_start,
       first(open ORDER BY date) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY date) AS close, sum(volume) AS volume, count(*) AS bars
FROM (SELECT *, unnest(['week', 'month', 'year']) AS timeframe FROM current_bars)
GROUP BY 1, 2, 3
