SELECT payee_id, book_id, name FROM payees WHERE deletion_count = 0
