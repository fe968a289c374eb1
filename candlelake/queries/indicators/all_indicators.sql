-- uses: frame_indicators, recursive_indicators
SELECT symbol, date, open, high, low, close, volume, year(date)::INT AS year,
       ma_5, ma_10, ma_20, ma_50, ma_200, ema_12, ema_26, rsi, macd, macd_signal, macd_histogram,
       bb_upper, bb_lower, bb_middle, volume_ma_10, volume_ratio, price_change, price_change_pct,
       daily_return
FROM frame_indicators JOIN recursive_indicators USING (symbol, date, close)
QUALIFY count(*) OVER (PARTITION BY symbol) >= 20
