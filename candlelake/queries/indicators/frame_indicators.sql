-- Reads unique_bars, which the using statement names.
WITH moves AS (
    SELECT symbol, date, open, high, low, close, volume, row_number() OVER w AS n,
           coalesce(close - lag(close) OVER w, 0) AS change, close / lag(close) OVER w - 1 AS daily_return
    FROM unique_bars WINDOW w AS (PARTITION BY symbol ORDER BY date)
), frames AS (
    SELECT *,
           CASE WHEN n >= 5 THEN avg(close) OVER (w ROWS 4 PRECEDING) END AS ma_5,
           CASE WHEN n >= 10 THEN avg(close) OVER (w ROWS 9 PRECEDING) END AS ma_10,
           CASE WHEN n >= 20 THEN avg(close) OVER (w ROWS 19 PRECEDING) END AS ma_20,
           CASE WHEN n >= 50 THEN avg(close) OVER (w ROWS 49 PRECEDING) END AS ma_50,
           CASE WHEN n >= 200 THEN avg(close) OVER (w ROWS 199 PRECEDING) END AS ma_200,
           CASE WHEN n >= 10 THEN avg(volume) OVER (w ROWS 9 PRECEDING) END AS volume_ma_10,
           avg(close) OVER (w ROWS 19 PRECEDING) AS ma20,
           stddev_samp(close) OVER (w ROWS 19 PRECEDING) AS deviation,
           avg(greatest(change, 0)) OVER (w ROWS 13 PRECEDING) AS gain,
           avg(greatest(-change, 0)) OVER (w ROWS 13 PRECEDING) AS loss
    FROM moves WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT *,
       CASE WHEN n >= 14 THEN 100 * gain / nullif(gain + loss, 0) END AS rsi,
       ma_20 + 2 * deviation AS bb_upper, ma_20 - 2 * deviation AS bb_lower, ma_20 AS bb_middle,
       volume / nullif(volume_ma_10, 0) AS volume_ratio,
       close - open AS price_change, 100 * (close - open) / nullif(open, 0) AS price_change_pct
FROM frames
