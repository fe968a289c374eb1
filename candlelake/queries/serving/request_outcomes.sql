-- uses: distinct_requests
SELECT request_id, endpoint,
       CASE endpoint
           WHEN 'history' THEN CASE
               WHEN NOT EXISTS (SELECT 1 FROM symbol_index WHERE symbol = term) THEN 404
               WHEN len([bound FOR bound IN [start_date, end_date] IF bound <> '' AND (
                        NOT regexp_full_match(bound, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                        OR bound LIKE '0000%' OR TRY_CAST(bound AS DATE) IS NULL)]) > 0 THEN 400
               ELSE 200 END
           WHEN 'search' THEN CASE WHEN search_text <> '' THEN 200 ELSE 400 END
           WHEN 'exchange' THEN CASE
               WHEN row_limit = 0 THEN 404
               WHEN upper(term) IN (SELECT upper(exchange) FROM symbol_index) THEN 200
               ELSE 404 END
           WHEN 'symbols' THEN 200
           ELSE 404 END AS status
FROM distinct_requests
