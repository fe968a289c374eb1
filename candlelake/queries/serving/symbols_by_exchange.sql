-- uses: distinct_requests
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY symbol, file_path)::INT AS position,
       symbol, exchange, file_path, last_ingested_at AS last_update
FROM distinct_requests JOIN symbol_index ON upper(exchange) = upper(term)
WHERE endpoint = 'exchange'
QUALIFY row_limit < 0 OR position <= coalesce(row_limit, 100)
