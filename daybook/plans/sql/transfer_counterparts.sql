-- uses: posted_transactions
WITH legs AS (
    SELECT line_id, book_id, account_id, transfer_ref,
           if(left(transfer_ref, 1) BETWEEN '0' AND '9', 'number', 'name') AS ref_kind
    FROM split_lines JOIN posted_transactions USING (book_id, txn_id)
    WHERE deletion_count = 0 AND transfer_ref IS NOT NULL
), found AS (
    SELECT *, CASE ref_kind
        WHEN 'number' THEN (
            SELECT txns.account_id
            FROM split_lines AS other LEFT JOIN txns USING (txn_id)
            WHERE other.book_id = legs.book_id AND other.deletion_count = 0
              AND other.external_no = try_cast(regexp_extract(legs.transfer_ref, '^\d+') AS BIGINT)
            ORDER BY other.line_id LIMIT 1)
        ELSE (
            SELECT min(named.account_id)
            FROM accounts AS named
            WHERE named.book_id = legs.book_id AND named.deletion_count = 0
              AND named.name = regexp_replace(legs.transfer_ref, '^[ \t]+|[ \t]+$', '', 'g'))
        END AS transfer_account_id
    FROM legs
)
SELECT found.*, accounts.name AS transfer_account
FROM found LEFT JOIN accounts ON accounts.account_id = found.transfer_account_id
