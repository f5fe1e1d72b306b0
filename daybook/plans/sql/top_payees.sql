-- uses: period_expenses
-- doubles: avg_base total_base
SELECT *
FROM (
    SELECT book_id, coalesce(payee, '(no payee)') AS payee, count(*) AS charges,
           round(avg(-amount_base)::DECIMAL(38, 7)) AS avg_base, round(sum(-amount_base)) AS total_base,
           string_agg(DISTINCT currency, ',' ORDER BY currency) AS currencies
    FROM period_expenses
    GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY total_base DESC NULLS LAST, payee) <= 25
