-- uses: filter_min_history
SELECT file_id, path, exchange,
       (SELECT count(*) FROM raw_bars r WHERE r.file_id = f.file_id) AS rows_in,
       (SELECT count(*) FROM clean_bars c WHERE c.file_id = f.file_id) AS rows_clean,
       (SELECT count(*) FROM dedup_keep_last d SEMI JOIN filter_min_history USING (symbol, date)
        WHERE d.file_id = f.file_id) AS rows_out,
       (SELECT count(*) FROM typed_records t
        WHERE t.file_id = f.file_id AND has_date AND date IS NULL) AS bad_dates,
       file_id NOT IN (SELECT file_id FROM typed_records WHERE has_date AND date IS NULL) AS ok
FROM discover_history_files f
