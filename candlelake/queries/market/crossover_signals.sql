-- uses: enrich_bars
SELECT symbol, kind, date, CASE WHEN gap > 0 THEN 'up' ELSE 'down' END AS direction, close
FROM (SELECT *, 'ma' AS kind, ma_50 - ma_200 AS gap FROM enrich_bars
      UNION ALL SELECT *, 'macd', macd - macd_signal FROM enrich_bars)
WHERE abs(gap) > 1e-9 * close
QUALIFY sign(gap) <> lag(sign(gap)) OVER (PARTITION BY symbol, kind ORDER BY date)
