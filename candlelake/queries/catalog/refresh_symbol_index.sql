-- uses: upsert_symbol_index
SELECT * FROM upsert_symbol_index
