WITH staged AS (
    SELECT *, string_split(path, '/') AS part FROM file_inventory WHERE path LIKE 'staging/%'
)
SELECT path, length FROM staged
WHERE len(part) = 3 AND path LIKE '%.zip' AND length < 1048576
  AND part[2] IN (SELECT part[2] FROM staged
                  WHERE len(part) = 4 AND part[3] = 'historical' AND part[4] LIKE '%Upto%.csv')
