WITH feeds AS (
    SELECT feed, min(try_strptime(date_str, '%Y%m%d')) AS first_day FROM download_ledger
    WHERE regexp_full_match(date_str, '[0-9]{8}') AND date_str NOT LIKE '0000%' GROUP BY feed
), weekdays AS (
    SELECT feed, strftime(day, '%Y%m%d') AS date_str
    FROM (SELECT feed, unnest(generate_series(first_day, TIMESTAMP '2025-02-28', INTERVAL 1 DAY)) AS day
          FROM feeds)
    WHERE isodow(day) <= 5
)
SELECT feed, date_str,
       CASE WHEN l.feed IS NULL THEN 'never_tried'
            WHEN coalesce(status, '') NOT IN ('downloaded', 'skipped') THEN 'failed'
            WHEN f.path IS NULL THEN 'file_missing'
            WHEN size IS DISTINCT FROM length THEN 'size_differs' END AS reason
FROM weekdays
LEFT JOIN download_ledger l USING (feed, date_str)
LEFT JOIN file_inventory f ON f.path = l.path
WHERE reason IS NOT NULL
