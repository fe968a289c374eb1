-- Reads unique_bars, which the using statement names.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date) AS n FROM unique_bars
), steps AS (
    SELECT symbol, date, close, n, close AS ema_12, close AS ema_26,
           0e0 AS macd_signal, 0e0 AS gain, 0e0 AS loss
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT symbol, date, close, n, fast, slow,
           signal + (fast - slow - signal) * (2 / 10) / (1 - pow(8 / 10, n)), gain, loss
    FROM (SELECT b.*, s.macd_signal AS signal,
                 s.ema_12 + (b.close - s.ema_12) * (2 / 13) / (1 - pow(11 / 13, b.n)) AS fast,
                 s.ema_26 + (b.close - s.ema_26) * (2 / 27) / (1 - pow(25 / 27, b.n)) AS slow,
                 (13 * s.gain + greatest(b.close - s.close, 0)) / 14 AS gain,
                 (13 * s.loss + greatest(s.close - b.close, 0)) / 14 AS loss
          FROM steps s JOIN numbered b ON b.symbol = s.symbol AND b.n = s.n + 1)
)
SELECT symbol, date, close, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal,
       ema_12 - ema_26 - macd_signal AS macd_histogram, 100 * gain / nullif(gain + loss, 0) AS rsi14
FROM steps
