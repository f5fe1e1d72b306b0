-- Each landed file once, with the pair and format that its name gives.
SELECT DISTINCT feed_id, file_name, fetched_at, body, file_name[1:3] AS from_ccy, file_name[5:7] AS to_ccy,
       split_part(file_name, '.', 2) AS provider
FROM rate_feeds
WHERE regexp_full_match(file_name, '[A-Z]{3}-[A-Z]{3}\.(csv|keyed\.json|chart\.json)')
