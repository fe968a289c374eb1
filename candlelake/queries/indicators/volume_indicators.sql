-- uses: current_bars AS unique_bars, frame_indicators
SELECT symbol, date, volume, volume_ma_10, volume_ratio FROM frame_indicators
