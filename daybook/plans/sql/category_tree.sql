-- uses: book_entities
WITH RECURSIVE categories AS (
    SELECT tag.*
    FROM ledger_tags AS tag JOIN book_entities AS entity USING (book_id, entity_no)
    WHERE entity.name = 'CategoryTag' AND tag.deletion_count = 0
), climb (tag_id, next_up, full_name, visited) AS (
    SELECT tag_id, parent_id, name, [tag_id] FROM categories
    UNION ALL
    SELECT climb.tag_id, parent.parent_id, parent.name || ':' || climb.full_name, list_append(visited, parent.tag_id)
    FROM climb JOIN categories AS parent ON parent.tag_id = climb.next_up
    WHERE NOT list_contains(visited, parent.tag_id)
)
SELECT tag_id AS category_id, book_id, name, full_name, parent_id, (len(visited) - 1)::INT AS depth,
       if(type_code = 1, 'expense', if(type_code = 2, 'income', 'system')) AS kind,
       hidden, tax_ref_us, tax_ref_ca
FROM (SELECT * FROM climb ANTI JOIN categories ON categories.tag_id = climb.next_up) JOIN categories USING (tag_id)
