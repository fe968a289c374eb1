SELECT term, count(DISTINCT request_id) AS requests,
       EXISTS (SELECT 1 FROM symbol_index WHERE symbol = term) AS indexed
FROM api_requests WHERE endpoint = 'history' GROUP BY term
