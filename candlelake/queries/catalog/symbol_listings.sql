-- uses: typed_records, discover_history_files
SELECT DISTINCT symbol, replace(exchange, 'HSX', 'HOSE') AS exchange
FROM typed_records JOIN discover_history_files USING (file_id)
WHERE symbol IS NOT NULL AND exchange <> 'UNKNOWN'
