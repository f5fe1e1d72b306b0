-- uses: lines_in_base currencies_without_series stale_rate_pairs
SELECT book_id, 'lines without rate' AS finding, currency AS subject, count(*) AS n
FROM lines_in_base WHERE amount_base IS NULL GROUP BY ALL
UNION ALL
SELECT book_id, 'no daily series', currency, 1 FROM currencies_without_series
UNION ALL
SELECT NULL, 'stale pair', concat(from_ccy, '/', to_ccy), 1 FROM stale_rate_pairs
