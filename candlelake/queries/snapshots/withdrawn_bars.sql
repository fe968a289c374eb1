-- uses: typed_records, discover_history_files, dedup_keep_last
WITH ranked AS (
    SELECT file_id, row_number() OVER (ORDER BY snapshot_date NULLS FIRST, path) AS place
    FROM discover_history_files
), mentions AS (
    SELECT symbol, file_id, place, min(date) AS first_date, max(date) AS last_date, list(date) AS dates
    FROM typed_records JOIN ranked USING (file_id) WHERE date IS NOT NULL GROUP BY ALL
)
SELECT bar.symbol, bar.date, bar.file_id, line_no, close, volume, count(*) AS omissions,
       arg_min(later.file_id, later.place) AS first_omitted_by,
       arg_max(later.file_id, later.place) AS last_omitted_by
FROM dedup_keep_last AS bar JOIN ranked USING (file_id)
JOIN mentions AS later ON later.symbol = bar.symbol AND later.place > ranked.place
WHERE date > first_date AND date < last_date AND NOT list_contains(dates, date)
GROUP BY ALL
