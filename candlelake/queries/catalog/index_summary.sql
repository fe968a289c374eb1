SELECT row_number() OVER (ORDER BY count(*) DESC, exchange NULLS FIRST)::INT AS position, exchange,
       count(*) AS entries, count(DISTINCT symbol) AS symbols,
       min(first_date) AS first_date, max(last_date) AS last_date
FROM symbol_index GROUP BY exchange
UNION ALL
SELECT 0, NULL, count(*), count(DISTINCT symbol), min(first_date), max(last_date) FROM symbol_index
