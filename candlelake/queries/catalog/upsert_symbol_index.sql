-- uses: build_symbol_index
SELECT * FROM build_symbol_index
UNION ALL
SELECT * FROM symbol_index ANTI JOIN build_symbol_index USING (symbol, file_path)
