-- uses: index_summary
SELECT position, exchange, entries FROM index_summary WHERE position > 0
