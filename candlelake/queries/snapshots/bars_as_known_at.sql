-- uses: dedup_keep_last
WITH known AS (
    SELECT * FROM bar_versions JOIN snapshot_files USING (file_id)
    WHERE landed_at <= TIMESTAMPTZ '2025-01-15 00:00:00+00'
    QUALIFY version = max(version) OVER (PARTITION BY symbol, date)
)
SELECT symbol, date, k.open, k.high, k.low, k.close, k.volume, k.file_id, d.close AS final_close,
       [k.open, k.high, k.low, k.close, k.volume]
           IS DISTINCT FROM [d.open, d.high, d.low, d.close, d.volume] AS revised_later
FROM known k JOIN dedup_keep_last d USING (symbol, date)
