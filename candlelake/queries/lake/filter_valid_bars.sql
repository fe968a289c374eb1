SELECT * FROM stored_bars WHERE close > 0 AND volume >= 0
