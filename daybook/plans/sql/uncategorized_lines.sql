-- uses: all_uncategorized_lines
-- doubles: amount amount_base
SELECT *
FROM all_uncategorized_lines
QUALIFY row_number() OVER (PARTITION BY book_id
                           ORDER BY abs(ifnull(amount_base::DECIMAL(38, 4), amount)) DESC NULLS LAST, line_id) <= 50
