-- uses: counted_lines
SELECT * FROM counted_lines WHERE category_kind = 'expense' AND in_period
