-- uses: price_series
SELECT symbol, date, close, previous_close, daily_return FROM price_series
