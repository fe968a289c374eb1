-- uses: typed_records
SELECT file_id, line_no, symbol, date FROM typed_records WHERE symbol IS NOT NULL AND date IS NOT NULL
