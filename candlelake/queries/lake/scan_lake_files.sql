SELECT * EXCLUDE (row_id), year(date)::INT AS path_year FROM stored_bars
