-- uses: ingest_file_status
SELECT exchange, count(*) AS files, sum(rows_in)::BIGINT AS rows_in,
       sum(rows_clean)::BIGINT AS rows_clean, sum(rows_out)::BIGINT AS rows_out
FROM ingest_file_status GROUP BY exchange
