-- uses: request_outcomes
SELECT request_id, term AS symbol, indicators IS NOT FALSE AS indicators,
       coalesce(TRY_CAST(start_date AS DATE), DATE '0001-01-01') AS earliest,
       coalesce(TRY_CAST(end_date AS DATE), DATE '9999-12-31') AS latest
FROM distinct_requests JOIN request_outcomes USING (request_id, endpoint)
WHERE endpoint = 'history' AND status = 200
