WITH commonest AS (
    SELECT book_id, currency
    FROM accounts
    WHERE deletion_count = 0 AND currency IS NOT NULL
    GROUP BY book_id, currency
    QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY count(*) DESC, currency) = 1
)
SELECT book_id, coalesce(nullif(home_currency, ''), currency) AS base_currency
FROM books LEFT JOIN commonest USING (book_id)
