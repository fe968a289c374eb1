-- uses: current_bars AS unique_bars, frame_indicators
SELECT symbol, date, close, bb_upper, bb_lower, bb_middle FROM frame_indicators
