-- uses: categorised_lines transfer_counterparts split_tags
-- doubles: amount
SELECT line.* EXCLUDE (status, excluded), transfer_account_id, transfer_account, tags, status, excluded
FROM categorised_lines AS line
LEFT JOIN transfer_counterparts USING (line_id)
LEFT JOIN split_tags USING (line_id)
