-- uses: counted_lines categorised_lines
-- doubles: spent_base uncleared_base
WITH named AS (
    SELECT DISTINCT line_id, name AS tag
    FROM (SELECT line_id, book_id, unnest(tag_nos) AS tag_no FROM split_lines)
    JOIN ledger_tags USING (book_id, tag_no)
    WHERE name IS NOT NULL
)
SELECT book_id, tag, count(*) AS lines, round(sum(-amount_base)) AS spent_base,
       round(sum(-amount_base) FILTER (status = 'uncleared')) AS uncleared_base,
       min(txn_date) AS first_date, max(txn_date) AS last_date
FROM counted_lines
JOIN named USING (line_id)
JOIN (SELECT line_id, status FROM categorised_lines) USING (line_id)
WHERE kind = 'cashflow' AND in_period
GROUP BY ALL
