WITH numbers AS (
    SELECT *, [CASE WHEN regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                         AND isfinite(TRY_CAST(field AS DOUBLE))
                    THEN TRY_CAST(field AS DOUBLE) END
               FOR field IN [open, high, low, close, volume]] AS number
    FROM raw_bars
)
SELECT file_id, line_no, ticker, dtyyyymmdd,
       nullif(upper(regexp_replace(ticker, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')),
              '') AS symbol,
       CASE WHEN regexp_full_match(dtyyyymmdd, ' *[0-9]{8} *') AND trim(dtyyyymmdd, ' ') NOT LIKE '0000%'
            THEN try_strptime(trim(dtyyyymmdd, ' '), '%Y%m%d')::DATE END AS date,
       coalesce(trim(dtyyyymmdd, ' '), '') <> '' AS has_date,
       number[1] AS open, number[2] AS high, number[3] AS low, number[4] AS close, number[5] AS volume
FROM numbers
