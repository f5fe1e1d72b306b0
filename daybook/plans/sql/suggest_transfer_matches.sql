-- uses: ledger_lines lines_in_base
WITH priced AS (
    SELECT ledger_lines.*, amount_base FROM ledger_lines JOIN lines_in_base USING (line_id)
), legs AS (
    SELECT * FROM priced WHERE is_transfer AND transfer_account_id IS NULL
), fitting AS (
    SELECT leg.line_id, other.line_id AS match_line_id, other.account_id AS match_account_id,
           abs(other.txn_date - leg.txn_date)::INT AS days_apart,
           CASE WHEN other.transfer_account_id = leg.account_id THEN 0 WHEN other.is_transfer THEN 1 ELSE 2 END AS tier
    FROM legs AS leg
    JOIN priced AS other USING (book_id)
    WHERE other.account_id <> leg.account_id
      AND abs(other.txn_date - leg.txn_date) <= 3
      AND sign(other.amount) * sign(leg.amount) = -1
      AND (other.transfer_account_id IS NULL OR other.transfer_account_id = leg.account_id)
      AND CASE WHEN other.currency = leg.currency THEN other.amount = -leg.amount
               ELSE 20 * abs(other.amount_base + leg.amount_base) <= abs(leg.amount_base) END
)
SELECT line_id, book_id, count(match_line_id) OVER (PARTITION BY line_id) AS candidates,
       match_line_id, match_account_id, days_apart
FROM legs LEFT JOIN fitting USING (line_id)
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY tier, days_apart, match_line_id) = 1
