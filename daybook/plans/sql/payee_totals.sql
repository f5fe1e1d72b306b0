-- uses: period_expenses
-- doubles: total_base
SELECT book_id, payee, count(*) AS charges, round(sum(-amount_base)) AS total_base
FROM period_expenses
GROUP BY book_id, payee
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY total_base DESC NULLS LAST, payee NULLS LAST) <= 20
