-- uses: filter_valid_bars
SELECT * FROM filter_valid_bars QUALIFY row_id = max(row_id) OVER (PARTITION BY symbol, date)
