-- uses: counted_lines
-- doubles: spent_base
SELECT book_id, month, round(sum(-amount_base)) AS spent_base
FROM counted_lines
WHERE in_period AND kind = 'cashflow' AND contains(lower(category), 'groc')
GROUP BY ALL
