-- uses: period_expenses
-- doubles: spent_base
WITH ranked AS (
    SELECT book_id, category AS path, count(*) AS n, sum(-amount_base) AS spent,
           row_number() OVER (PARTITION BY book_id ORDER BY spent DESC NULLS LAST, path NULLS LAST)::INT AS place
    FROM period_expenses
    GROUP BY book_id, category
)
SELECT book_id, place, path AS category, n AS lines, round(spent) AS spent_base FROM ranked WHERE place <= 10
UNION ALL
SELECT book_id, 11, 'everything else', sum(n)::BIGINT, round(sum(spent)) FROM ranked WHERE place > 10 GROUP BY book_id
