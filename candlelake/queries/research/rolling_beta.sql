-- uses: current_bars
WITH steps AS (
    SELECT own.symbol, date, own.close / lag(own.close) OVER w - 1 AS y,
           market.close / lag(market.close) OVER w - 1 AS x
    FROM current_bars own JOIN current_bars market USING (date)
    WHERE market.symbol = 'QXBENCH' AND own.symbol <> 'QXBENCH'
    WINDOW w AS (PARTITION BY own.symbol ORDER BY date)
)
SELECT symbol, date,
       CASE WHEN min(x) OVER w = max(x) OVER w THEN NULL
            WHEN min(y) OVER w = max(y) OVER w THEN 0
            ELSE regr_slope(y, x) OVER w END AS beta,
       CASE WHEN min(x) OVER w < max(x) OVER w AND min(y) OVER w < max(y) OVER w
            THEN corr(y, x) OVER w END AS correlation
FROM steps
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS 59 PRECEDING)
QUALIFY count(x) OVER w = 60
