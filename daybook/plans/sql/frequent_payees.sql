-- uses: counted_lines
SELECT payee, count(*) AS lines, sum(count(*)) OVER ()::BIGINT AS total_lines
FROM counted_lines
WHERE category_kind = 'expense' AND payee IS NOT NULL
GROUP BY payee
QUALIFY lines >= 0.002 * total_lines
