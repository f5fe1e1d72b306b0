-- uses: lines_in_base
SELECT DISTINCT txn_id, book_id, txn_date, currency, fx_rate FROM lines_in_base
