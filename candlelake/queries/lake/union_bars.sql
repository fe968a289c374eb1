-- uses: derive_year, clean_bars
SELECT * FROM derive_year UNION ALL BY NAME SELECT * FROM clean_bars
