-- uses: counted_lines
-- doubles: spent_base
SELECT book_id, month, top_category, count(*) AS lines, sum(-amount_base) AS spent_base
FROM counted_lines
WHERE category_kind = 'expense'
GROUP BY ALL
