-- uses: dedup_keep_last AS unique_bars, all_indicators
SELECT * FROM all_indicators
