WITH @listings_cte
  SELECT 'price' AS column_name, count(price) AS n, avg(price::DOUBLE) AS mean,
         CASE WHEN count(price) >= 2 THEN stddev_samp(price::DOUBLE) END AS std, min(price::DOUBLE) AS min,
         quantile_cont(price::DOUBLE, 0.25) AS q1, quantile_cont(price::DOUBLE, 0.5) AS median,
         quantile_cont(price::DOUBLE, 0.75) AS q3, max(price::DOUBLE) AS max FROM listings
UNION ALL
  SELECT 'price_per_sqft' AS column_name, count(price_per_sqft) AS n, avg(price_per_sqft::DOUBLE) AS mean,
         CASE WHEN count(price_per_sqft) >= 2 THEN stddev_samp(price_per_sqft::DOUBLE) END AS std, min(price_per_sqft::DOUBLE) AS min,
         quantile_cont(price_per_sqft::DOUBLE, 0.25) AS q1, quantile_cont(price_per_sqft::DOUBLE, 0.5) AS median,
         quantile_cont(price_per_sqft::DOUBLE, 0.75) AS q3, max(price_per_sqft::DOUBLE) AS max FROM listings
UNION ALL
  SELECT 'area' AS column_name, count(area) AS n, avg(area::DOUBLE) AS mean,
         CASE WHEN count(area) >= 2 THEN stddev_samp(area::DOUBLE) END AS std, min(area::DOUBLE) AS min,
         quantile_cont(area::DOUBLE, 0.25) AS q1, quantile_cont(area::DOUBLE, 0.5) AS median,
         quantile_cont(area::DOUBLE, 0.75) AS q3, max(area::DOUBLE) AS max FROM listings
UNION ALL
  SELECT 'bedRoom' AS column_name, count(bedRoom) AS n, avg(bedRoom::DOUBLE) AS mean,
         CASE WHEN count(bedRoom) >= 2 THEN stddev_samp(bedRoom::DOUBLE) END AS std, min(bedRoom::DOUBLE) AS min,
         quantile_cont(bedRoom::DOUBLE, 0.25) AS q1, quantile_cont(bedRoom::DOUBLE, 0.5) AS median,
         quantile_cont(bedRoom::DOUBLE, 0.75) AS q3, max(bedRoom::DOUBLE) AS max FROM listings
UNION ALL
  SELECT 'bathroom' AS column_name, count(bathroom) AS n, avg(bathroom::DOUBLE) AS mean,
         CASE WHEN count(bathroom) >= 2 THEN stddev_samp(bathroom::DOUBLE) END AS std, min(bathroom::DOUBLE) AS min,
         quantile_cont(bathroom::DOUBLE, 0.25) AS q1, quantile_cont(bathroom::DOUBLE, 0.5) AS median,
         quantile_cont(bathroom::DOUBLE, 0.75) AS q3, max(bathroom::DOUBLE) AS max FROM listings
UNION ALL
  SELECT 'floorNum' AS column_name, count(floorNum) AS n, avg(floorNum::DOUBLE) AS mean,
         CASE WHEN count(floorNum) >= 2 THEN stddev_samp(floorNum::DOUBLE) END AS std, min(floorNum::DOUBLE) AS min,
         quantile_cont(floorNum::DOUBLE, 0.25) AS q1, quantile_cont(floorNum::DOUBLE, 0.5) AS median,
         quantile_cont(floorNum::DOUBLE, 0.75) AS q3, max(floorNum::DOUBLE) AS max FROM listings
