-- uses: required_rate_pairs offered_series
WITH extents AS (
    SELECT currency, provider, min(rate_date) AS first_date, max(rate_date) AS last_date, count(*) AS days
    FROM offered_series
    GROUP BY ALL
), choices AS (
    SELECT currency, CASE
        WHEN currency = 'ISK' THEN 'spot'
        WHEN currency = 'SEK' AND bool_or(provider = 'chart') THEN 'chart'
        WHEN currency = 'ARS' AND bool_or(provider = 'csv') THEN 'csv'
        WHEN currency IN ('SEK', 'ARS') THEN if(bool_or(provider = 'cache'), 'cache', 'none')
        WHEN bool_or(provider = 'keyed' AND last_date >= DATE '2026-05-16') THEN 'keyed'
        WHEN bool_or(provider = 'chart' AND last_date >= DATE '2026-05-16') THEN 'chart'
        WHEN bool_or(provider = 'keyed') THEN 'keyed'
        WHEN bool_or(provider = 'cache') THEN 'cache'
        WHEN bool_or(provider = 'chart') THEN 'chart'
        ELSE 'none' END AS choice
    FROM required_rate_pairs LEFT JOIN extents USING (currency)
    GROUP BY currency
)
SELECT choices.*, first_date, last_date, days
FROM choices LEFT JOIN extents ON extents.currency = choices.currency AND provider = choice
