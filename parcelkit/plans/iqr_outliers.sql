WITH @listings_cte,
q AS (SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM listings WHERE price IS NOT NULL),
b AS (SELECT q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound FROM q)
SELECT property_id, property_type, price, lower_bound, upper_bound
FROM listings, b WHERE price IS NOT NULL AND (price < lower_bound OR price > upper_bound)
