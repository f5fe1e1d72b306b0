-- uses: counted_lines
-- doubles: inflow_base outflow_base
SELECT book_id, institution, count(*) AS lines, coalesce(sum(amount_base) FILTER (amount_base > 0), 0) AS inflow_base,
       coalesce(sum(-amount_base) FILTER (amount_base < 0), 0) AS outflow_base
FROM counted_lines JOIN accounts USING (book_id, account_id)
WHERE kind = 'cashflow' AND year(txn_date) = 2025
GROUP BY ALL
