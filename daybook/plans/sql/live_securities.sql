SELECT * EXCLUDE (deletion_count) FROM securities WHERE deletion_count = 0
