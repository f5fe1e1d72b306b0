-- uses: period_expenses category_tree
-- doubles: own_base total_base
WITH RECURSIVE credited (category_id, amount_base, is_own) AS (
    SELECT category_id, amount_base, true FROM period_expenses
    UNION ALL
    SELECT parent_id, amount_base, false FROM credited JOIN category_tree USING (category_id) WHERE depth > 0
)
SELECT category_id, book_id, full_name, depth, coalesce(sum(-amount_base) FILTER (is_own), 0) AS own_base,
       coalesce(sum(-amount_base), 0) AS total_base, count(*) AS total_lines
FROM credited JOIN category_tree USING (category_id)
GROUP BY ALL
