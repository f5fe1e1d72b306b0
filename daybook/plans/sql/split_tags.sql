-- uses: posted_transactions
SELECT line_id, book_id, string_agg(tag.name, ', ' ORDER BY tag.name) AS tags
FROM (SELECT DISTINCT line_id, book_id, txn_id, unnest(tag_nos) AS tag_no FROM split_lines WHERE deletion_count = 0)
JOIN posted_transactions USING (book_id, txn_id)
JOIN ledger_tags AS tag USING (book_id, tag_no)
WHERE tag.name IS NOT NULL
GROUP BY line_id, book_id
