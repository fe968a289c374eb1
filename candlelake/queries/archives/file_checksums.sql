SELECT archive_id, path, sha256(content) AS sha256, octet_length(content) AS size,
       count(*) OVER (PARTITION BY content) AS copies,
       first_value(archive_id) OVER (PARTITION BY content ORDER BY landed_at, archive_id) AS first_archive_id
FROM archives
