-- uses: named_feeds
WITH bars AS (
    SELECT feed_id, from_ccy AS first_ccy, to_ccy AS second_ccy,
           unnest(try_cast(try_cast(body AS JSON) -> '/chart/result/0/timestamp' AS BIGINT[])) AS stamp,
           unnest(try_cast(try_cast(body AS JSON) -> '/chart/result/0/indicators/quote/0/close' AS DOUBLE[])) AS close
    FROM named_feeds
    WHERE provider = 'chart'
)
SELECT feed_id, (TIMESTAMP '1970-01-01 01:00:00' + to_seconds(stamp))::DATE AS rate_date,
       if(first_ccy = 'USD', second_ccy, first_ccy) AS from_ccy,
       if(first_ccy = 'USD', first_ccy, second_ccy) AS to_ccy,
       max(if(first_ccy = 'USD', 1 / close, close)) AS rate
FROM bars
WHERE close > 0 AND rate_date <= DATE '2026-06-15'
GROUP BY ALL
