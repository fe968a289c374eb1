-- uses: typed_records
SELECT file_id, line_no, open, high, low, close, volume FROM typed_records
