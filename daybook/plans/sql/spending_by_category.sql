-- uses: period_expenses
-- doubles: spent_base share_pct
SELECT book_id, category, lines, round(spent) AS spent_base,
       round((100 * spent / nullif(sum(spent) OVER (PARTITION BY book_id), 0))::DECIMAL(38, 9), 1) AS share_pct
FROM (SELECT book_id, category, count(*) AS lines, sum(-amount_base) AS spent FROM period_expenses GROUP BY ALL)
