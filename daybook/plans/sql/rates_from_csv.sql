-- uses: named_feeds
WITH records AS (
    SELECT feed_id, from_ccy, to_ccy, string_split(rtrim(unnest(lines), chr(13)), ',') AS fields,
           generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, string_split(body, chr(10)) AS lines FROM named_feeds WHERE provider = 'csv')
)
SELECT feed_id, try_cast(fields[1] AS DATE) AS rate_date, from_ccy, to_ccy, try_cast(fields[2] AS DOUBLE) AS rate,
       coalesce(nullif(fields[3], ''), 'csv') AS source
FROM records
WHERE line_no > 1 AND rate_date::VARCHAR = fields[1]
  AND regexp_full_match(fields[2], '[0-9.eE+-]+') AND rate > 0 AND isfinite(rate)
QUALIFY line_no = max(line_no) OVER (PARTITION BY feed_id, rate_date)
