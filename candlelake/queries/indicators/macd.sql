-- uses: current_bars AS unique_bars, recursive_indicators
SELECT symbol, date, close, macd, macd_signal, macd_histogram FROM recursive_indicators
