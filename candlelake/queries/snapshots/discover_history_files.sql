-- uses: exchange_from_filename
SELECT file_id, path, exchange,
       CASE WHEN dotted NOT LIKE '%0000' THEN try_strptime(dotted, '%d.%m.%Y')::DATE END AS snapshot_date
FROM (SELECT *, string_split(path, '/')[-1] AS name,
             regexp_extract(name, 'Upto([0-9]{2}\.[0-9]{2}\.[0-9]{4})', 1) AS dotted
      FROM exchange_from_filename)
WHERE name LIKE '%Upto%.csv' OR name LIKE '%Historical%.csv' OR name LIKE '%historical%.csv'
