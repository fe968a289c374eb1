-- uses: snapshot_date_keys
SELECT run_id, feed, date_str, reason IN ('etag', 'last_modified', 'size') AS skip, reason
FROM (SELECT DISTINCT run_id, feed, date_str,
             CASE WHEN l.date_str IS NULL THEN 'new'
                  WHEN NOT EXISTS (SELECT 1 FROM file_inventory f WHERE f.path = l.path) THEN 'file_missing'
                  WHEN r.etag = l.etag AND r.etag <> '' THEN 'etag'
                  WHEN r.last_modified = l.last_modified AND r.last_modified <> '' THEN 'last_modified'
                  WHEN regexp_full_match(content_length, '[0-9]+')
                       AND TRY_CAST(content_length AS BIGINT) = size AND size > 0 THEN 'size'
                  ELSE 'changed' END AS reason
      FROM download_runs r
      JOIN snapshot_date_keys USING (run_id, feed)
      LEFT JOIN download_ledger l USING (feed, date_str)
      WHERE date_str IS NOT NULL)
