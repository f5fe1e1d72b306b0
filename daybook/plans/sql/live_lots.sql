SELECT *
FROM (SELECT position_id, unnest(lots, recursive := true) FROM positions)
WHERE deletion_count = 0
