-- uses: lines_in_base currencies_without_series stale_rate_pairs
SELECT *, lines_without_rate + stale_pairs = 0 AND without_series IS NULL AS healthy
FROM (
    SELECT book_id, NOT has_tag_bridge AS tag_bridge_missing,
           (SELECT count(*) FROM lines_in_base WHERE book_id = b.book_id AND amount_base IS NULL) AS lines_without_rate,
           (SELECT count(*) FROM stale_rate_pairs) AS stale_pairs,
           (SELECT string_agg(currency, ',' ORDER BY currency) FROM currencies_without_series WHERE book_id = b.book_id)
               AS without_series
    FROM books AS b
)
