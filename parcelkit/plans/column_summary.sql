WITH @listings_cte
  SELECT 'property_id' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(property_id) AS nulls,
         (count(*) - count(property_id))::DOUBLE / count(*) AS null_share, count(DISTINCT property_id) AS distinct_values FROM listings
UNION ALL
  SELECT 'property_type' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(property_type) AS nulls,
         (count(*) - count(property_type))::DOUBLE / count(*) AS null_share, count(DISTINCT property_type) AS distinct_values FROM listings
UNION ALL
  SELECT 'society' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(society) AS nulls,
         (count(*) - count(society))::DOUBLE / count(*) AS null_share, count(DISTINCT society) AS distinct_values FROM listings
UNION ALL
  SELECT 'sector' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(sector) AS nulls,
         (count(*) - count(sector))::DOUBLE / count(*) AS null_share, count(DISTINCT sector) AS distinct_values FROM listings
UNION ALL
  SELECT 'price' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count(price) AS nulls,
         (count(*) - count(price))::DOUBLE / count(*) AS null_share, count(DISTINCT price) AS distinct_values FROM listings
UNION ALL
  SELECT 'price_per_sqft' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count(price_per_sqft) AS nulls,
         (count(*) - count(price_per_sqft))::DOUBLE / count(*) AS null_share, count(DISTINCT price_per_sqft) AS distinct_values FROM listings
UNION ALL
  SELECT 'area' AS column_name, 'double' AS data_type, count(*) AS rows, count(*) - count(area) AS nulls,
         (count(*) - count(area))::DOUBLE / count(*) AS null_share, count(DISTINCT area) AS distinct_values FROM listings
UNION ALL
  SELECT 'areaWithType' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(areaWithType) AS nulls,
         (count(*) - count(areaWithType))::DOUBLE / count(*) AS null_share, count(DISTINCT areaWithType) AS distinct_values FROM listings
UNION ALL
  SELECT 'bedRoom' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) - count(bedRoom) AS nulls,
         (count(*) - count(bedRoom))::DOUBLE / count(*) AS null_share, count(DISTINCT bedRoom) AS distinct_values FROM listings
UNION ALL
  SELECT 'bathroom' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) - count(bathroom) AS nulls,
         (count(*) - count(bathroom))::DOUBLE / count(*) AS null_share, count(DISTINCT bathroom) AS distinct_values FROM listings
UNION ALL
  SELECT 'balcony' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(balcony) AS nulls,
         (count(*) - count(balcony))::DOUBLE / count(*) AS null_share, count(DISTINCT balcony) AS distinct_values FROM listings
UNION ALL
  SELECT 'additionalRoom' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(additionalRoom) AS nulls,
         (count(*) - count(additionalRoom))::DOUBLE / count(*) AS null_share, count(DISTINCT additionalRoom) AS distinct_values FROM listings
UNION ALL
  SELECT 'floorNum' AS column_name, 'int' AS data_type, count(*) AS rows, count(*) - count(floorNum) AS nulls,
         (count(*) - count(floorNum))::DOUBLE / count(*) AS null_share, count(DISTINCT floorNum) AS distinct_values FROM listings
UNION ALL
  SELECT 'facing' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(facing) AS nulls,
         (count(*) - count(facing))::DOUBLE / count(*) AS null_share, count(DISTINCT facing) AS distinct_values FROM listings
UNION ALL
  SELECT 'agePossession' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(agePossession) AS nulls,
         (count(*) - count(agePossession))::DOUBLE / count(*) AS null_share, count(DISTINCT agePossession) AS distinct_values FROM listings
UNION ALL
  SELECT 'nearbyLocations' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(nearbyLocations) AS nulls,
         (count(*) - count(nearbyLocations))::DOUBLE / count(*) AS null_share, count(DISTINCT nearbyLocations) AS distinct_values FROM listings
UNION ALL
  SELECT 'furnishDetails' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(furnishDetails) AS nulls,
         (count(*) - count(furnishDetails))::DOUBLE / count(*) AS null_share, count(DISTINCT furnishDetails) AS distinct_values FROM listings
UNION ALL
  SELECT 'features' AS column_name, 'string' AS data_type, count(*) AS rows, count(*) - count(features) AS nulls,
         (count(*) - count(features))::DOUBLE / count(*) AS null_share, count(DISTINCT features) AS distinct_values FROM listings
UNION ALL
  SELECT 'scraped_at' AS column_name, 'timestamp' AS data_type, count(*) AS rows, count(*) - count(scraped_at) AS nulls,
         (count(*) - count(scraped_at))::DOUBLE / count(*) AS null_share, count(DISTINCT scraped_at) AS distinct_values FROM listings
