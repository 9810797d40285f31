WITH @listings_cte,
base AS (SELECT property_type, area, price FROM listings WHERE area IS NOT NULL AND price IS NOT NULL AND property_type IS NOT NULL),
rng AS (SELECT min(area) AS xa, max(area) AS xb, min(price) AS ya, max(price) AS yb FROM base)
SELECT property_type,
       CASE WHEN xb = xa THEN 0 ELSE least(CAST(floor((area - xa) / ((xb - xa) / 20)) AS INTEGER), 19) END AS area_bin,
       CASE WHEN yb = ya THEN 0 ELSE least(CAST(floor((price - ya) / ((yb - ya) / 20)) AS INTEGER), 19) END AS price_bin,
       count(*) AS rows
FROM base, rng GROUP BY 1, 2, 3
