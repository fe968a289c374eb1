-- uses: bar_versions
WITH steps AS (
    SELECT later.symbol, later.date, later.version, later.file_id, later.line_no,
           [name FOR name IN [
               CASE WHEN later.open IS DISTINCT FROM earlier.open THEN 'open' END,
               CASE WHEN later.high IS DISTINCT FROM earlier.high THEN 'high' END,
               CASE WHEN later.low IS DISTINCT FROM earlier.low THEN 'low' END,
               CASE WHEN later.close <> earlier.close THEN 'close' END,
               CASE WHEN later.volume <> earlier.volume THEN 'volume' END
           ] IF name IS NOT NULL] AS changed,
           earlier.close AS old_close, later.close AS new_close,
           earlier.volume AS old_volume, later.volume AS new_volume
    FROM bar_versions later
    JOIN bar_versions earlier
      ON later.symbol = earlier.symbol AND later.date = earlier.date AND later.version = earlier.version + 1
)
SELECT symbol, date, row_number() OVER (PARTITION BY symbol, date ORDER BY version)::INT AS revision_no,
       file_id, line_no, changed, old_close, new_close, old_volume, new_volume
FROM steps WHERE len(changed) > 0
