-- uses: enrich_bars
SELECT symbol, date, coalesce(COLUMNS(* EXCLUDE (symbol, date)), 0) FROM enrich_bars
