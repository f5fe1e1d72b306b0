-- uses: book_entities
SELECT tag_id, book_id, tag.name, description
FROM ledger_tags AS tag JOIN book_entities AS entity USING (book_id, entity_no)
WHERE entity.name = 'UserTag' AND deletion_count = 0
