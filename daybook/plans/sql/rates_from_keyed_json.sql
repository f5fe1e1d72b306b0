-- uses: named_feeds
WITH days AS (
    SELECT feed_id, from_ccy, to_ccy,
           unnest(map_entries(try_cast(try_cast(body AS JSON) -> 'rates' AS MAP(VARCHAR, JSON))), recursive := true)
    FROM named_feeds
    WHERE provider = 'keyed'
)
SELECT feed_id, try_cast(key AS DATE) AS rate_date, from_ccy, to_ccy, try_cast(value -> to_ccy AS DOUBLE) AS rate
FROM days
WHERE rate_date::VARCHAR = key AND json_type(value -> to_ccy) IN ('DOUBLE', 'UBIGINT') AND rate > 0 AND isfinite(rate)
