-- uses: rate_table_rebuild
SELECT * FROM rate_table_rebuild QUALIFY rate_date = max(rate_date) OVER (PARTITION BY from_ccy, to_ccy)
