-- uses: stored_years, symbol_exchange_map
SELECT symbol, coalesce(exchange, 'UNKNOWN') AS exchange, file_path, NULL::VARCHAR AS member_name,
       first_date, last_date, record_count, TIMESTAMPTZ '2025-03-15 00:00:00+00' AS last_ingested_at
FROM stored_years LEFT JOIN symbol_exchange_map USING (symbol)
