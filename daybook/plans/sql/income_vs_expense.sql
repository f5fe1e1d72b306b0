-- uses: counted_lines
-- doubles: income_base expenses_base net_base savings_rate_pct
SELECT book_id, month, round(earned) AS income_base, round(spent) AS expenses_base, round(earned - spent) AS net_base,
       if(earned > 0 AND month <> '2026-06', round((100 * (earned - spent) / earned)::DECIMAL(38, 9)), NULL)
           AS savings_rate_pct,
       if(month = '2026-06', 'partial month', NULL) AS note
FROM (
    SELECT book_id, month, sum(if(category_kind = 'income', amount_base, 0)) AS earned,
           sum(if(category_kind = 'expense', -amount_base, 0)) AS spent
    FROM counted_lines
    WHERE in_period AND category_kind <> 'system'
    GROUP BY ALL
)
