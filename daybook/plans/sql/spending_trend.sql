-- uses: counted_lines
-- doubles: last_month_base avg_prior_12m_base diff_base diff_pct
SELECT book_id, top_category, '2026-05' AS last_full_month, round(in_may) AS last_month_base,
       round(usual::DECIMAL(38, 6)) AS avg_prior_12m_base, round((in_may - usual)::DECIMAL(38, 6)) AS diff_base,
       if(usual > 0, round((100 * (in_may - usual) / usual)::DECIMAL(38, 9)), NULL) AS diff_pct
FROM (
    SELECT book_id, top_category,
           coalesce(sum(-amount_base) FILTER (month = '2026-05' AND category IS NOT NULL), 0) AS in_may,
           coalesce(sum(-amount_base) FILTER (month < '2026-05' AND category IS NOT NULL), 0) / 12 AS usual
    FROM counted_lines
    WHERE category_kind = 'expense' AND month BETWEEN '2025-05' AND '2026-05'
    GROUP BY ALL
)
