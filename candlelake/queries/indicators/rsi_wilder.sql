-- uses: current_bars AS unique_bars, frame_indicators, recursive_indicators
SELECT symbol, date, ma20, rsi14 FROM frame_indicators JOIN recursive_indicators USING (symbol, date)
