-- uses: price_series
SELECT symbol, date,
       CASE WHEN isfinite(COLUMNS(* EXCLUDE (symbol, date))) THEN COLUMNS(* EXCLUDE (symbol, date)) END
FROM (SELECT symbol, date, 100 * ((close - open) / open) AS price_change_pct, daily_return,
             close * volume AS turnover
      FROM price_series)
