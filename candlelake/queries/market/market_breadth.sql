-- uses: price_series
WITH framed AS (
    SELECT *, avg(close) OVER (w ROWS 199 PRECEDING) AS mean,
           max(close) OVER (w ROWS BETWEEN 251 PRECEDING AND 1 PRECEDING) AS highest,
           min(close) OVER (w ROWS BETWEEN 251 PRECEDING AND 1 PRECEDING) AS lowest
    FROM price_series WINDOW w AS (PARTITION BY symbol ORDER BY date)
), daily AS (
    SELECT date, count(*) AS symbols, count(*) FILTER (bar_no >= 200) AS with_ma_200,
           count(*) FILTER (bar_no >= 200 AND close - mean > 1e-9 * close) AS above_ma_200,
           count(*) FILTER (bar_no >= 252 AND close > highest) AS new_highs,
           count(*) FILTER (bar_no >= 252 AND close < lowest) AS new_lows,
           count(*) FILTER (close > previous_close) - count(*) FILTER (close < previous_close) AS net_advances
    FROM framed GROUP BY date
)
SELECT *, sum(net_advances) OVER (ORDER BY date)::BIGINT AS advance_decline_line FROM daily
