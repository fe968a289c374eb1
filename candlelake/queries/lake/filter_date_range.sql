-- uses: current_bars
SELECT * EXCLUDE (row_id), year(date)::INT AS year
FROM current_bars WHERE date BETWEEN DATE '2020-01-01' AND DATE '2024-06-30'
