SELECT row_number() OVER (ORDER BY label NULLS FIRST)::INT AS position,
       CASE WHEN label <> '' THEN label ELSE 'Unknown' END AS exchange,
       count(*) AS symbol_count, count(DISTINCT symbol) AS distinct_symbols
FROM (SELECT symbol, exchange AS label FROM symbol_index) GROUP BY label
