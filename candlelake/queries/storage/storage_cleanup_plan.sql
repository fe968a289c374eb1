-- uses: superseded_archives
SELECT * FROM (
    SELECT path, length,
           CASE WHEN regexp_matches(path, '(\.part|\.tmp|\.temp|~)$') THEN 'temporary'
                WHEN path LIKE 'staging/%' AND ends_with(path, '/.DS_Store') THEN 'litter'
                WHEN path IN (SELECT path FROM superseded_archives) THEN 'superseded_archive'
                WHEN path LIKE 'logs/%.log' AND path NOT LIKE 'logs/%/%'
                     AND modified_at < TIMESTAMPTZ '2025-02-13 00:00:00+00' THEN 'old_log'
                WHEN regexp_matches(path, '\.(bak|backup|old)$')
                     AND modified_at < TIMESTAMPTZ '2025-03-08 00:00:00+00' THEN 'old_backup' END AS reason
    FROM file_inventory
) WHERE reason IS NOT NULL
