WITH @listings_cte
SELECT CAST(row_number() OVER (ORDER BY price DESC, property_id, property_type) AS INTEGER) AS rank,
       property_id, property_type, society, sector, price
FROM listings WHERE price IS NOT NULL
ORDER BY price DESC, property_id, property_type
LIMIT 10
