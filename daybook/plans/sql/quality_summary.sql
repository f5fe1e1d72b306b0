-- uses: all_uncategorized_lines look_alike_groups one_legged_transfers stale_accounts old_uncleared
-- uses: unpriced_holdings unit_gaps lines_in_base stale_rate_pairs
UNPIVOT (
    SELECT book_id,
        (SELECT count(*) FROM all_uncategorized_lines WHERE book_id = b.book_id) AS "uncategorized lines (period)",
        (SELECT count(*) FROM look_alike_groups WHERE book_id = b.book_id AND in_period)
            AS "possible duplicate groups (period)",
        (SELECT count(*) FROM one_legged_transfers WHERE book_id = b.book_id) AS "one-legged transfers (all time)",
        (SELECT count(*) FROM stale_accounts WHERE book_id = b.book_id) AS "stale open accounts",
        (SELECT coalesce(sum(uncleared), 0)::BIGINT FROM old_uncleared WHERE book_id = b.book_id)
            AS "uncleared older than 90 days",
        (SELECT count(*) FROM unpriced_holdings WHERE book_id = b.book_id) AS "holdings without a recent price",
        (SELECT count(*) FROM unit_gaps WHERE book_id = b.book_id) AS "positions where lots differ from transactions",
        (SELECT count(*) FROM lines_in_base WHERE book_id = b.book_id AND amount_base IS NULL)
            AS "split lines with no exchange rate",
        (SELECT count(*) FROM stale_rate_pairs) AS "currency pairs with stale rates"
    FROM books AS b
) ON COLUMNS(* EXCLUDE (book_id)) INTO NAME check_name VALUE n
