-- uses: category_tree
-- doubles: target
SELECT item.book_id, goal.budget, category_id, full_name AS category, goal.effective, goal.amount AS target
FROM (SELECT book_id, tag_id AS category_id, unnest(budget_targets) AS goal FROM ledger_tags) AS item
LEFT JOIN category_tree USING (category_id)
WHERE goal.deletion_count = 0
