SELECT CAST(scraped_at AS DATE) AS day, 'flat' AS source, count(*) AS rows, count(DISTINCT property_id) AS distinct_ads
FROM flat_ads WHERE scraped_at IS NOT NULL GROUP BY 1
UNION ALL
SELECT CAST(scraped_at AS DATE) AS day, 'house' AS source, count(*) AS rows, count(DISTINCT property_id) AS distinct_ads
FROM house_ads WHERE scraped_at IS NOT NULL GROUP BY 1
