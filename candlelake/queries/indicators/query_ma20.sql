-- uses: current_bars AS unique_bars, frame_indicators
SELECT symbol, date, close, ma20 FROM frame_indicators
