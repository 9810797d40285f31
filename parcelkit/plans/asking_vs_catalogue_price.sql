WITH @listings_cte,
configs AS (@project_price_configs),
catalogue AS (
  SELECT project, config, price_low, price_high,
         TRY_CAST(regexp_extract(config, '^([0-9]+) BHK$', 1) AS INTEGER) AS bedrooms,
         lower(trim(regexp_replace(replace(replace(regexp_replace(project, '[0-9]+(\.[0-9]+)? ?★', '', 'g'), chr(8203), ''), chr(160), ' '), '\s+', ' ', 'g'))) AS name
  FROM configs
)
SELECT project, config, property_type, price_low, price_high,
       count(*) AS n,
       median(price) AS median_price,
       CASE WHEN price_low IS NOT NULL THEN count(*) FILTER (round(price, 4) < round(price_low, 4)) END AS n_below,
       CASE WHEN price_high IS NOT NULL THEN count(*) FILTER (round(price, 4) > round(price_high, 4)) END AS n_above
FROM catalogue JOIN listings ON society = name AND bedRoom = bedrooms
WHERE price IS NOT NULL
GROUP BY project, config, property_type, price_low, price_high
