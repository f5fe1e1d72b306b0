-- uses: period_expenses
-- doubles: spent_base
SELECT book_id, month, top_category, round(sum(-amount_base)) AS spent_base FROM period_expenses GROUP BY ALL
