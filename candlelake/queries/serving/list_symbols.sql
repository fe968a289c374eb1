-- uses: distinct_requests
WITH pairs AS (
    SELECT row_number() OVER (ORDER BY symbol, exchange NULLS FIRST)::INT AS position, symbol, exchange
    FROM symbol_index GROUP BY symbol, exchange
)
SELECT request_id, pairs.*
FROM distinct_requests JOIN pairs ON row_limit < 0 OR position <= coalesce(row_limit, 100)
WHERE endpoint = 'symbols'
