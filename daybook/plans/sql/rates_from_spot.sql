WITH quotes AS (
    SELECT from_ccy, to_ccy, (TIMESTAMP '2001-01-01' + to_seconds(quote_secs))::DATE AS rate_date,
           CASE WHEN rate IS NULL OR rate = 0 THEN manual_rate ELSE rate END AS value
    FROM (SELECT unnest(spot_quotes, recursive := true) FROM books)
    WHERE deletion_count = 0 AND from_ccy IS NOT NULL AND to_ccy IS NOT NULL AND quote_secs IS NOT NULL
      AND value > 0 AND isfinite(value)
)
SELECT from_ccy, to_ccy, rate_date, coalesce(max(inverted), max(direct)) AS rate, 'spot' AS source
FROM (
    SELECT from_ccy, to_ccy, rate_date, value AS direct, NULL AS inverted FROM quotes
    UNION ALL
    SELECT to_ccy, from_ccy, rate_date, NULL, 1 / value FROM quotes
)
GROUP BY ALL
