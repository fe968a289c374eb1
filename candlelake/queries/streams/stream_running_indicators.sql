-- uses: current_bars AS unique_bars, frame_indicators, recursive_indicators
SELECT symbol, date, close, ma_20, ema_12, ema_26, macd, macd_signal, rsi14
FROM frame_indicators JOIN recursive_indicators USING (symbol, date, close)
