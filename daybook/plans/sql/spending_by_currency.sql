-- uses: period_expenses
-- doubles: spent spent_base share_pct
SELECT book_id, category, currency, spent, round(converted) AS spent_base, round(share, 1) AS share_pct,
       (currency <> 'USD' AND share > 50) IS TRUE AS foreign_dominates
FROM (
    SELECT book_id, category, currency, round(sum(-amount), 2) AS spent, sum(-amount_base) AS converted,
           (100 * converted / nullif(sum(converted) OVER (PARTITION BY book_id, category), 0))::DECIMAL(38, 9) AS share
    FROM period_expenses
    GROUP BY book_id, category, currency
)
