-- uses: current_bars
WITH falls AS (
    SELECT symbol, date, max(close) OVER w AS peak, 1 - close / max(close) OVER w AS drawdown
    FROM current_bars WINDOW w AS (PARTITION BY symbol ORDER BY date)
), worst AS (
    SELECT symbol, peak, drawdown, CASE WHEN drawdown > 0 THEN date END AS trough_date FROM falls
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, date) = 1
)
SELECT symbol, drawdown AS max_drawdown,
       max(date) FILTER (date < trough_date AND close = peak) AS peak_date, trough_date,
       min(date) FILTER (date > trough_date AND close >= peak) AS recovery_date
FROM worst JOIN current_bars USING (symbol) GROUP BY symbol, drawdown, trough_date
