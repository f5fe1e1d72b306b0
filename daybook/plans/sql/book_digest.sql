-- uses: net_worth_by_type income_vs_expense top_categories_with_remainder portfolio_totals recurring_charges
-- uses: quality_summary
-- doubles: net_worth_base income_base expenses_base savings_rate_pct portfolio_base
SELECT book_id,
       (SELECT total_base FROM net_worth_by_type WHERE book_id = b.book_id AND type_rank = 3) AS net_worth_base,
       income_base, expenses_base, savings_rate_pct,
       (SELECT category FROM top_categories_with_remainder WHERE book_id = b.book_id AND place = 1) AS biggest_category,
       (SELECT value_base FROM portfolio_totals WHERE book_id = b.book_id) AS portfolio_base,
       (SELECT count(*) FROM recurring_charges WHERE book_id = b.book_id AND state = 'active') AS active_subscriptions,
       (SELECT count(*) FROM quality_summary WHERE book_id = b.book_id AND n > 0) AS failed_checks
FROM books AS b LEFT JOIN (FROM income_vs_expense WHERE month = '2026-05') USING (book_id)
