-- uses: home_expenses
-- doubles: spent_home
SELECT book_id, month, home AS base_currency, count(*) AS lines, count(*) FILTER (amount_home IS NULL) AS unconverted,
       round(sum(-amount_home)) AS spent_home
FROM home_expenses
GROUP BY ALL
