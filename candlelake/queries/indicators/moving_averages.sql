-- uses: current_bars AS unique_bars, frame_indicators
SELECT symbol, date, close, ma_5, ma_10, ma_20, ma_50, ma_200 FROM frame_indicators
