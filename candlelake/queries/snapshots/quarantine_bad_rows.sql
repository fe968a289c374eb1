-- uses: clean_bars
SELECT raw_bars.*,
       CASE WHEN typed.symbol IS NULL THEN 'no_symbol'
            WHEN NOT typed.has_date THEN 'no_date'
            WHEN typed.date IS NULL THEN 'bad_date'
            WHEN typed.close IS NULL THEN 'no_close'
            WHEN typed.close <= 0 THEN 'close_not_positive'
            WHEN typed.volume IS NULL THEN 'no_volume'
            ELSE 'negative_volume' END AS reason
FROM raw_bars
JOIN typed_records typed USING (file_id, line_no)
ANTI JOIN clean_bars USING (file_id, line_no)
