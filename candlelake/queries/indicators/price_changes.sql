-- uses: current_bars AS unique_bars, frame_indicators
SELECT symbol, date, price_change, price_change_pct, daily_return FROM frame_indicators
