-- uses: current_bars AS unique_bars, frame_indicators
SELECT symbol, date, open, close, price_change, price_change_pct FROM frame_indicators
