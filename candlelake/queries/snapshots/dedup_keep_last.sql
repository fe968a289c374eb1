-- uses: bar_versions
SELECT symbol, date, open, high, low, close, volume, file_id, line_no, versions
FROM bar_versions WHERE version = versions
