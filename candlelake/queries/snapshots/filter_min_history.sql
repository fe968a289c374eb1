-- uses: dedup_keep_last
SELECT symbol, date, open, high, low, close, volume
FROM dedup_keep_last QUALIFY count(*) OVER (PARTITION BY symbol) >= 20
