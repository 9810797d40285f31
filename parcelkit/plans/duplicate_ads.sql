SELECT 'flat' AS source,
         (SELECT count(*) FROM flat_ads) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM flat_ads)) AS distinct_rows,
         (SELECT count(*) FROM flat_ads) - (SELECT count(*) FROM (SELECT DISTINCT * FROM flat_ads)) AS extra_copies,
         (SELECT count(DISTINCT property_id) FROM flat_ads) AS distinct_ids,
         (SELECT count(*) FROM (SELECT property_id FROM (SELECT DISTINCT * FROM flat_ads) GROUP BY property_id HAVING count(*) > 1)) AS rescraped_ids
UNION ALL
SELECT 'house' AS source,
         (SELECT count(*) FROM house_ads) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM house_ads)) AS distinct_rows,
         (SELECT count(*) FROM house_ads) - (SELECT count(*) FROM (SELECT DISTINCT * FROM house_ads)) AS extra_copies,
         (SELECT count(DISTINCT property_id) FROM house_ads) AS distinct_ids,
         (SELECT count(*) FROM (SELECT property_id FROM (SELECT DISTINCT * FROM house_ads) GROUP BY property_id HAVING count(*) > 1)) AS rescraped_ids
