-- uses: typed_records
SELECT file_id, line_no, symbol, date, open, high, low, close, volume, year(date)::INT AS year
FROM typed_records
WHERE symbol IS NOT NULL AND date IS NOT NULL AND close > 0 AND volume >= 0
