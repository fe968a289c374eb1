-- uses: typed_records
SELECT dtyyyymmdd, count(*) AS records, date FROM typed_records GROUP BY dtyyyymmdd, date
