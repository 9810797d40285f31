WITH @listings_cte,
q AS (SELECT quantile_cont(price_per_sqft, 0.25) AS q1, quantile_cont(price_per_sqft, 0.75) AS q3 FROM listings WHERE price_per_sqft IS NOT NULL),
b AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
flagged AS (
  SELECT property_id, property_type, price, area, price_per_sqft,
         coalesce(price_per_sqft < lo OR price_per_sqft > hi, false) AS repaired
  FROM listings, b
),
fixed AS (
  SELECT property_id, property_type, price,
         CASE WHEN repaired AND area < 1000 THEN area * 9 ELSE area END AS area, price_per_sqft, repaired
  FROM flagged
)
SELECT property_id, property_type, price, area,
       CASE WHEN repaired THEN (CASE WHEN area IS NULL OR area = 0 THEN NULL ELSE round_even(price * 1e7 / area, 0) END) ELSE price_per_sqft END AS price_per_sqft,
       repaired
FROM fixed
