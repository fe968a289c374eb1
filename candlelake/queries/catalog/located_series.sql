-- uses: price_series, symbol_exchange_map
SELECT price_series.*, coalesce(exchange, 'UNKNOWN') AS exchange
FROM price_series LEFT JOIN symbol_exchange_map USING (symbol)
