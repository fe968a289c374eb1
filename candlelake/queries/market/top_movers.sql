-- uses: price_series
SELECT date, board, row_number() OVER (PARTITION BY date, board ORDER BY score, symbol)::INT AS position,
       symbol, close, volume, daily_return
FROM (SELECT *, 'gainers' AS board, -daily_return AS score FROM price_series WHERE daily_return > 0
      UNION ALL SELECT *, 'losers', daily_return FROM price_series WHERE daily_return < 0
      UNION ALL SELECT *, 'most_active', -volume FROM price_series WHERE volume > 0)
QUALIFY position <= 10
