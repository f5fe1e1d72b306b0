-- uses: account_worth
-- doubles: total_base
SELECT book_id, 0 AS type_rank, account_type, count(*) AS accounts, round(sum(worth)) AS total_base
FROM account_worth
GROUP BY book_id, account_type
UNION ALL
SELECT books.book_id, type_rank, label, count(account_id), round(sum(worth))
FROM books
JOIN (VALUES (1, 'ASSETS', 1), (2, 'LIABILITIES', -1), (3, 'NET WORTH', NULL)) AS summary (type_rank, label, side)
    ON true
LEFT JOIN account_worth AS w ON w.book_id = books.book_id AND (side IS NULL OR sign(worth) = side)
GROUP BY ALL
