-- uses: current_holdings
-- doubles: value_base share_pct
SELECT book_id, dimension, bucket, count(*) AS positions, round(sum(worth)) AS value_base,
       round((100 * sum(worth) / nullif(sum(sum(worth)) OVER (PARTITION BY book_id, dimension), 0))::DECIMAL(38, 9), 1)
           AS share_pct
FROM (
    SELECT book_id, unnest(['asset class', 'currency']) AS dimension,
           unnest([coalesce(asset_class, 'Unknown'), currency]) AS bucket, value_base AS worth
    FROM current_holdings
)
GROUP BY book_id, dimension, bucket
