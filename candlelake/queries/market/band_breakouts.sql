-- uses: enrich_bars
SELECT symbol, date, side, close, CASE side WHEN 'above' THEN bb_upper ELSE bb_lower END AS band, volume_ratio
FROM (SELECT *, CASE WHEN close - bb_upper > 1e-6 * close THEN 'above'
                     WHEN bb_lower - close > 1e-6 * close THEN 'below' END AS side
      FROM enrich_bars)
WINDOW w AS (PARTITION BY symbol ORDER BY date)
QUALIFY side IS NOT NULL AND lag(bb_upper) OVER w IS NOT NULL AND side IS DISTINCT FROM lag(side) OVER w
