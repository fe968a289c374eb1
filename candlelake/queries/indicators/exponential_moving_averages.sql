-- uses: current_bars AS unique_bars, recursive_indicators
SELECT symbol, date, close, ema_12, ema_26 FROM recursive_indicators
