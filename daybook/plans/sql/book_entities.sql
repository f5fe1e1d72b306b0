SELECT book_id, unnest(entities, recursive := true) FROM books
