-- uses: posted_transactions
SELECT book_id, strftime(first_day, '%Y-%m') AS month, last_day(first_day) AS month_end
FROM (
    SELECT book_id,
           unnest(generate_series(date_trunc('month', min(txn_date))::TIMESTAMP,
                                  greatest(max(txn_date), DATE '2026-06-15')::TIMESTAMP,
                                  INTERVAL 1 MONTH)) AS first_day
    FROM posted_transactions
    GROUP BY book_id
)
