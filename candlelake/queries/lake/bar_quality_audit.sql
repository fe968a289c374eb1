-- uses: price_series
SELECT row_id, 'missing_value' AS fault, symbol, date FROM stored_bars
WHERE open + high + low + close + volume IS NULL
UNION ALL
SELECT row_id, 'price_not_positive', symbol, date FROM stored_bars
WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
UNION ALL
SELECT row_id, 'high_below_low', symbol, date FROM stored_bars WHERE high < low
UNION ALL
SELECT row_id, 'outside_range', symbol, date FROM stored_bars
WHERE high >= low AND (open > high OR open < low OR close > high OR close < low)
UNION ALL
SELECT row_id, 'repeated', symbol, date FROM stored_bars
QUALIFY row_id < max(row_id) OVER (PARTITION BY symbol, date)
UNION ALL
SELECT row_id, 'jump', symbol, date FROM price_series
WHERE close > 2 * previous_close OR close < previous_close / 2
