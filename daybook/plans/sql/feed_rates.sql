-- uses: named_feeds rates_from_csv rates_from_keyed_json rates_from_chart_json
-- The daily rates of all three formats, with the file they came from.
SELECT parsed.*, provider, file_name, fetched_at
FROM (
    SELECT * EXCLUDE (source) FROM rates_from_csv
    UNION ALL SELECT * FROM rates_from_keyed_json
    UNION ALL SELECT * FROM rates_from_chart_json
) AS parsed
JOIN named_feeds USING (feed_id)
