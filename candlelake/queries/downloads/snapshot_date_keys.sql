SELECT DISTINCT run_id, feed, date_arg,
       CASE WHEN coalesce(date_arg, '') = ''
            THEN strftime(make_timestamp(epoch_us(started_at)) - INTERVAL 1 DAY, '%Y%m%d')
            WHEN regexp_full_match(date_arg, '[0-9]{8}') AND date_arg NOT LIKE '0000%'
                 AND try_strptime(date_arg, '%Y%m%d') IS NOT NULL THEN date_arg END AS date_str,
       date_str[7:8] || date_str[5:6] || date_str[1:4] AS ddmmyyyy
FROM download_runs
