WITH @listings_cte,
valid AS (SELECT property_id, property_type, area, bedRoom, price_per_sqft, area / bedRoom AS area_per_room
          FROM listings WHERE area IS NOT NULL AND bedRoom > 0),
q AS (SELECT quantile_cont(area_per_room, 0.02) AS q02 FROM valid WHERE price_per_sqft <= 20000)
SELECT property_id, property_type, area, bedRoom, area_per_room, q02 FROM valid, q WHERE area_per_room < 183
