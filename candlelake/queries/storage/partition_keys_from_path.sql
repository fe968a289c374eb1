SELECT path, symbol, CASE WHEN regexp_full_match(digits, '[0-9]{1,4}') THEN digits::INT END AS year, length
FROM (SELECT *, split_part([s FOR s IN segments IF starts_with(s, 'symbol=')][-1], '=', 2) AS symbol,
             split_part([s FOR s IN segments IF starts_with(s, 'year=')][-1], '=', 2) AS digits
      FROM (SELECT *, string_split(path, '/') AS segments FROM file_inventory))
WHERE starts_with(path, 'parquet/') AND segments[-1] ILIKE '%.parquet' AND segments[-1] NOT LIKE '.%'
  AND symbol <> ''
