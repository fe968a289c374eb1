-- uses: located_series
SELECT symbol, date, open, high, low, close, volume, exchange FROM located_series
