-- uses: upsert_bars AS unique_bars, all_indicators
SELECT * FROM all_indicators
