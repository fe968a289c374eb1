SELECT split_part(path, '/', 1) AS area, count(*) AS files, sum(length)::BIGINT AS bytes,
       round_even(sum(length) * 10 / 1048576, 0) / 10 AS mib
FROM file_inventory
WHERE regexp_matches(path, '^(staging|parquet|metadata|logs)/')
GROUP BY area
