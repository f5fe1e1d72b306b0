-- uses: period_charges
-- doubles: avg_amount avg_amount_base
SELECT book_id, payee, currency, charges, round(cadence)::INT AS every_days,
       round(mean::DECIMAL(38, 8), 2) AS avg_amount, round(mean_base::DECIMAL(38, 8)) AS avg_amount_base,
       first_date, last_date, if(last_date < DATE '2026-05-01', 'maybe cancelled', 'active') AS state
FROM (
    SELECT book_id, payee, currency, count(*) AS charges, min(txn_date) AS first_date, max(txn_date) AS last_date,
           (last_date - first_date) / (charges - 1) AS cadence, avg(charge) AS mean, avg(charge_base) AS mean_base,
           max(charge) <= 1.15 * min(charge) AS steady
    FROM period_charges
    GROUP BY book_id, payee, currency
)
WHERE charges >= 3 AND cadence BETWEEN 25 AND 35 AND steady
