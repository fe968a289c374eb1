-- uses: rsi_simple
WITH zoned AS (
    SELECT *, CASE WHEN rsi > 70.000001 THEN 'overbought' WHEN rsi < 29.999999 THEN 'oversold' END AS zone,
           row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS from_end
    FROM rsi_simple
), runs AS (
    SELECT *, from_end - row_number() OVER (PARTITION BY symbol, zone ORDER BY date DESC) AS run
    FROM zoned WHERE zone IS NOT NULL
)
SELECT symbol, min(date) AS start_date, max(date) AS end_date, zone, count(*) AS bars,
       CASE zone WHEN 'overbought' THEN max(rsi) ELSE min(rsi) END AS extreme_rsi,
       min(from_end) = 1 AS ongoing
FROM runs GROUP BY symbol, zone, run
