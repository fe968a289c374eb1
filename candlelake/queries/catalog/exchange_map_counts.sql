-- uses: symbol_exchange_map
SELECT name AS exchange,
       (SELECT count(DISTINCT symbol) FROM symbol_listings l WHERE name IN (l.exchange, 'ALL')) AS listed,
       (SELECT count(*) FROM symbol_exchange_map m WHERE name IN (m.exchange, 'ALL')) AS assigned
FROM (VALUES ('HOSE'), ('HNX'), ('UPCOM'), ('ALL')) labels(name)
