SELECT DISTINCT *,
       upper(regexp_replace(term, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'))
           AS search_text
FROM api_requests
