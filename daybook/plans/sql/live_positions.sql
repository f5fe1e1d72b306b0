-- uses: ledger_accounts live_securities latest_quotes
-- Live positions of live accounts and securities, with the latest price.
SELECT position_id, book_id, account_id, account, closed, security_id, security.name AS security, ticker, asset_class,
       coalesce(security.currency, holder.currency) AS currency, close_price AS price, quote_date AS price_date
FROM positions
JOIN ledger_accounts AS holder USING (book_id, account_id)
JOIN live_securities AS security USING (book_id, security_id)
LEFT JOIN latest_quotes USING (book_id, security_id)
WHERE deletion_count = 0
