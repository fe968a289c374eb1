-- uses: current_bars AS unique_bars, frame_indicators
SELECT symbol, date, rsi FROM frame_indicators
