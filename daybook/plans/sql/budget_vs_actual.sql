-- uses: budget_target_list home_expenses
-- doubles: target actual remaining
WITH planned AS (
    SELECT category_id, budget, printf('%04d-%02d', effective // 100, effective % 100) AS month, book_id,
           round(sum(target), 2) AS target
    FROM budget_target_list
    WHERE effective BETWEEN 202507 AND 202512 OR effective BETWEEN 202601 AND 202605
    GROUP BY ALL
)
SELECT planned.*, coalesce(spent, 0) AS actual, target - actual AS remaining
FROM planned
LEFT JOIN (SELECT category_id, month, sum(-amount_home) AS spent FROM home_expenses GROUP BY ALL)
    USING (category_id, month)
