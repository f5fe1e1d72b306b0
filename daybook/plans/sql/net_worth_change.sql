-- uses: net_worth_history
-- doubles: first_base last_base change_base
SELECT book_id, min(month) AS first_month, max(month) AS last_month,
       first(net_worth_base ORDER BY month) AS first_base, last(net_worth_base ORDER BY month) AS last_base,
       last_base - first_base AS change_base
FROM net_worth_history
GROUP BY book_id
