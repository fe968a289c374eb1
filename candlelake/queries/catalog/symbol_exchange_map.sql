-- uses: symbol_listings
SELECT symbol,
       CASE WHEN bool_or(exchange = 'UPCOM') THEN 'UPCOM'
            WHEN bool_or(exchange = 'HNX') THEN 'HNX'
            ELSE 'HOSE' END AS exchange
FROM symbol_listings GROUP BY symbol
