-- uses: category_tree live_payees live_tags
SELECT *
FROM (
    SELECT book_id, 'category' AS field, full_name AS name FROM category_tree
    UNION SELECT book_id, 'payee', name FROM live_payees
    UNION SELECT book_id, 'tag', name FROM live_tags
)
WHERE contains(lower(name), 'ca')
