-- uses: enrich_bars
WITH tests AS (
    SELECT *, unnest([
        {screen: 'overbought', x: rsi, y: 70}, {screen: 'oversold', x: 30, y: rsi},
        {screen: 'above_band', x: close, y: bb_upper}, {screen: 'below_band', x: bb_lower, y: close},
        {screen: 'uptrend', x: close, y: ma_50}, {screen: 'uptrend', x: ma_50, y: ma_200},
        {screen: 'downtrend', x: ma_200, y: ma_50}, {screen: 'downtrend', x: ma_50, y: close},
        {screen: 'macd_positive', x: ema_12, y: ema_26}, {screen: 'volume_surge', x: volume_ratio, y: 2}
    ], recursive := true)
    FROM enrich_bars WHERE date = (SELECT max(date) FROM enrich_bars)
)
SELECT symbol, screen, date, close, rsi, volume_ratio FROM tests
GROUP BY ALL HAVING bool_and((x - y > 1e-9 * greatest(abs(x), abs(y))) IS TRUE)
