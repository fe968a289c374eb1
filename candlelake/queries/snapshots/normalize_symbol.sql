-- uses: typed_records
SELECT ticker, count(*) AS records, symbol FROM typed_records GROUP BY ticker, symbol
