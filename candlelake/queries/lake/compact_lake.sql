-- uses: derive_year
SELECT * FROM derive_year QUALIFY row_id = max(row_id) OVER (PARTITION BY symbol, date)
