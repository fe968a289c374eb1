-- uses: bar_versions
WITH spans AS (
    SELECT symbol, replace(exchange, 'HSX', 'HOSE') AS exchange, min(date) AS first_date,
           max(date) AS last_date, count(DISTINCT date) AS days
    FROM bar_versions WHERE exchange <> 'UNKNOWN' GROUP BY 1, 2
)
SELECT *, count(*) OVER (PARTITION BY symbol)::INT AS exchanges,
       row_number() OVER (PARTITION BY symbol
                          ORDER BY last_date DESC, exchange <> 'UPCOM', exchange <> 'HNX') = 1 AS is_current
FROM spans
