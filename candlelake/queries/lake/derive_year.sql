SELECT *, year(date)::INT AS year FROM stored_bars
