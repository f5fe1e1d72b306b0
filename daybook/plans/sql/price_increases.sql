-- uses: period_charges
-- doubles: previous_avg_amount latest_amount increase_pct
SELECT book_id, payee, currency, charges, round(cadence)::INT AS every_days, previous_date,
       round(list_avg(earlier)::DECIMAL(38, 8), 2) AS previous_avg_amount, latest_date,
       round(latest, 2) AS latest_amount,
       round((100 * (latest / list_avg(earlier) - 1))::DECIMAL(38, 9), 1) AS increase_pct
FROM (
    SELECT book_id, payee, currency, count(*) AS charges, (max(txn_date) - min(txn_date)) / (charges - 1) AS cadence,
           list(charge) FILTER (NOT is_latest) AS earlier, max(txn_date) FILTER (NOT is_latest) AS previous_date,
           max(charge) FILTER (is_latest) AS latest, max(txn_date) AS latest_date
    FROM period_charges
    GROUP BY book_id, payee, currency
)
WHERE charges >= 3 AND cadence BETWEEN 20 AND 40 AND list_max(earlier) <= 1.25 * list_min(earlier)
  AND latest * len(earlier) > 1.02 * list_sum(earlier) AND latest * len(earlier) <= 2 * list_sum(earlier)
