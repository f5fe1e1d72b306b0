-- uses: period_expenses infer_base_currency pair_rates
-- The period's expense lines in their book's own currency.
SELECT book_id, category_id, month, home,
       round(round(amount * if(currency = home, 1, exact_rate), 8), 2) AS amount_home
FROM period_expenses
JOIN (SELECT book_id, base_currency AS home FROM infer_base_currency) USING (book_id)
ASOF LEFT JOIN pair_rates ON currency = from_ccy AND home = to_ccy AND txn_date >= holds_from
