-- uses: counted_lines
-- doubles: income_base
SELECT book_id, year(txn_date)::INT AS year, category, round(sum(amount_base)) AS income_base
FROM counted_lines
WHERE category_kind = 'income'
GROUP BY ALL
