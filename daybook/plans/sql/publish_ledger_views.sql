-- uses: ledger_accounts category_tree live_tags live_payees live_securities ledger_transactions ledger_lines
-- uses: lines_in_base daily_quotes latest_quotes current_holdings investment_transactions monthly_balances
-- uses: scheduled_entries
UNPIVOT (
    SELECT book_id,
        (SELECT count(*) FROM ledger_accounts WHERE book_id = b.book_id) AS ledger_accounts,
        (SELECT count(*) FROM category_tree WHERE book_id = b.book_id) AS category_tree,
        (SELECT count(*) FROM live_tags WHERE book_id = b.book_id) AS live_tags,
        (SELECT count(*) FROM live_payees WHERE book_id = b.book_id) AS live_payees,
        (SELECT count(*) FROM live_securities WHERE book_id = b.book_id) AS live_securities,
        (SELECT count(*) FROM ledger_transactions WHERE book_id = b.book_id) AS ledger_transactions,
        (SELECT count(*) FROM ledger_lines WHERE book_id = b.book_id) AS ledger_lines,
        (SELECT count(*) FROM lines_in_base WHERE book_id = b.book_id) AS lines_in_base,
        (SELECT count(*) FROM daily_quotes WHERE book_id = b.book_id) AS daily_quotes,
        (SELECT count(*) FROM latest_quotes WHERE book_id = b.book_id) AS latest_quotes,
        (SELECT count(*) FROM current_holdings WHERE book_id = b.book_id) AS current_holdings,
        (SELECT count(*) FROM investment_transactions WHERE book_id = b.book_id) AS investment_transactions,
        (SELECT count(*) FROM monthly_balances WHERE book_id = b.book_id) AS monthly_balances,
        (SELECT count(*) FROM scheduled_entries WHERE book_id = b.book_id) AS scheduled_entries
    FROM books AS b
) ON COLUMNS(* EXCLUDE (book_id)) INTO NAME view_name VALUE row_count
