WITH @listings_cte
  SELECT 'price' AS column_a, 'price' AS column_b, regr_count(price::DOUBLE, price::DOUBLE) AS n,
         CASE WHEN regr_count(price::DOUBLE, price::DOUBLE) >= 2 AND regr_sxx(price::DOUBLE, price::DOUBLE) > 0 AND regr_syy(price::DOUBLE, price::DOUBLE) > 0
              THEN regr_sxy(price::DOUBLE, price::DOUBLE) / sqrt(regr_sxx(price::DOUBLE, price::DOUBLE) * regr_syy(price::DOUBLE, price::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'price' AS column_a, 'price_per_sqft' AS column_b, regr_count(price::DOUBLE, price_per_sqft::DOUBLE) AS n,
         CASE WHEN regr_count(price::DOUBLE, price_per_sqft::DOUBLE) >= 2 AND regr_sxx(price::DOUBLE, price_per_sqft::DOUBLE) > 0 AND regr_syy(price::DOUBLE, price_per_sqft::DOUBLE) > 0
              THEN regr_sxy(price::DOUBLE, price_per_sqft::DOUBLE) / sqrt(regr_sxx(price::DOUBLE, price_per_sqft::DOUBLE) * regr_syy(price::DOUBLE, price_per_sqft::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'price' AS column_a, 'area' AS column_b, regr_count(price::DOUBLE, area::DOUBLE) AS n,
         CASE WHEN regr_count(price::DOUBLE, area::DOUBLE) >= 2 AND regr_sxx(price::DOUBLE, area::DOUBLE) > 0 AND regr_syy(price::DOUBLE, area::DOUBLE) > 0
              THEN regr_sxy(price::DOUBLE, area::DOUBLE) / sqrt(regr_sxx(price::DOUBLE, area::DOUBLE) * regr_syy(price::DOUBLE, area::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'price' AS column_a, 'bedRoom' AS column_b, regr_count(price::DOUBLE, bedRoom::DOUBLE) AS n,
         CASE WHEN regr_count(price::DOUBLE, bedRoom::DOUBLE) >= 2 AND regr_sxx(price::DOUBLE, bedRoom::DOUBLE) > 0 AND regr_syy(price::DOUBLE, bedRoom::DOUBLE) > 0
              THEN regr_sxy(price::DOUBLE, bedRoom::DOUBLE) / sqrt(regr_sxx(price::DOUBLE, bedRoom::DOUBLE) * regr_syy(price::DOUBLE, bedRoom::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'price' AS column_a, 'bathroom' AS column_b, regr_count(price::DOUBLE, bathroom::DOUBLE) AS n,
         CASE WHEN regr_count(price::DOUBLE, bathroom::DOUBLE) >= 2 AND regr_sxx(price::DOUBLE, bathroom::DOUBLE) > 0 AND regr_syy(price::DOUBLE, bathroom::DOUBLE) > 0
              THEN regr_sxy(price::DOUBLE, bathroom::DOUBLE) / sqrt(regr_sxx(price::DOUBLE, bathroom::DOUBLE) * regr_syy(price::DOUBLE, bathroom::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'price' AS column_a, 'floorNum' AS column_b, regr_count(price::DOUBLE, floorNum::DOUBLE) AS n,
         CASE WHEN regr_count(price::DOUBLE, floorNum::DOUBLE) >= 2 AND regr_sxx(price::DOUBLE, floorNum::DOUBLE) > 0 AND regr_syy(price::DOUBLE, floorNum::DOUBLE) > 0
              THEN regr_sxy(price::DOUBLE, floorNum::DOUBLE) / sqrt(regr_sxx(price::DOUBLE, floorNum::DOUBLE) * regr_syy(price::DOUBLE, floorNum::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'price_per_sqft' AS column_a, 'price' AS column_b, regr_count(price_per_sqft::DOUBLE, price::DOUBLE) AS n,
         CASE WHEN regr_count(price_per_sqft::DOUBLE, price::DOUBLE) >= 2 AND regr_sxx(price_per_sqft::DOUBLE, price::DOUBLE) > 0 AND regr_syy(price_per_sqft::DOUBLE, price::DOUBLE) > 0
              THEN regr_sxy(price_per_sqft::DOUBLE, price::DOUBLE) / sqrt(regr_sxx(price_per_sqft::DOUBLE, price::DOUBLE) * regr_syy(price_per_sqft::DOUBLE, price::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'price_per_sqft' AS column_a, 'price_per_sqft' AS column_b, regr_count(price_per_sqft::DOUBLE, price_per_sqft::DOUBLE) AS n,
         CASE WHEN regr_count(price_per_sqft::DOUBLE, price_per_sqft::DOUBLE) >= 2 AND regr_sxx(price_per_sqft::DOUBLE, price_per_sqft::DOUBLE) > 0 AND regr_syy(price_per_sqft::DOUBLE, price_per_sqft::DOUBLE) > 0
              THEN regr_sxy(price_per_sqft::DOUBLE, price_per_sqft::DOUBLE) / sqrt(regr_sxx(price_per_sqft::DOUBLE, price_per_sqft::DOUBLE) * regr_syy(price_per_sqft::DOUBLE, price_per_sqft::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'price_per_sqft' AS column_a, 'area' AS column_b, regr_count(price_per_sqft::DOUBLE, area::DOUBLE) AS n,
         CASE WHEN regr_count(price_per_sqft::DOUBLE, area::DOUBLE) >= 2 AND regr_sxx(price_per_sqft::DOUBLE, area::DOUBLE) > 0 AND regr_syy(price_per_sqft::DOUBLE, area::DOUBLE) > 0
              THEN regr_sxy(price_per_sqft::DOUBLE, area::DOUBLE) / sqrt(regr_sxx(price_per_sqft::DOUBLE, area::DOUBLE) * regr_syy(price_per_sqft::DOUBLE, area::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'price_per_sqft' AS column_a, 'bedRoom' AS column_b, regr_count(price_per_sqft::DOUBLE, bedRoom::DOUBLE) AS n,
         CASE WHEN regr_count(price_per_sqft::DOUBLE, bedRoom::DOUBLE) >= 2 AND regr_sxx(price_per_sqft::DOUBLE, bedRoom::DOUBLE) > 0 AND regr_syy(price_per_sqft::DOUBLE, bedRoom::DOUBLE) > 0
              THEN regr_sxy(price_per_sqft::DOUBLE, bedRoom::DOUBLE) / sqrt(regr_sxx(price_per_sqft::DOUBLE, bedRoom::DOUBLE) * regr_syy(price_per_sqft::DOUBLE, bedRoom::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'price_per_sqft' AS column_a, 'bathroom' AS column_b, regr_count(price_per_sqft::DOUBLE, bathroom::DOUBLE) AS n,
         CASE WHEN regr_count(price_per_sqft::DOUBLE, bathroom::DOUBLE) >= 2 AND regr_sxx(price_per_sqft::DOUBLE, bathroom::DOUBLE) > 0 AND regr_syy(price_per_sqft::DOUBLE, bathroom::DOUBLE) > 0
              THEN regr_sxy(price_per_sqft::DOUBLE, bathroom::DOUBLE) / sqrt(regr_sxx(price_per_sqft::DOUBLE, bathroom::DOUBLE) * regr_syy(price_per_sqft::DOUBLE, bathroom::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'price_per_sqft' AS column_a, 'floorNum' AS column_b, regr_count(price_per_sqft::DOUBLE, floorNum::DOUBLE) AS n,
         CASE WHEN regr_count(price_per_sqft::DOUBLE, floorNum::DOUBLE) >= 2 AND regr_sxx(price_per_sqft::DOUBLE, floorNum::DOUBLE) > 0 AND regr_syy(price_per_sqft::DOUBLE, floorNum::DOUBLE) > 0
              THEN regr_sxy(price_per_sqft::DOUBLE, floorNum::DOUBLE) / sqrt(regr_sxx(price_per_sqft::DOUBLE, floorNum::DOUBLE) * regr_syy(price_per_sqft::DOUBLE, floorNum::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'area' AS column_a, 'price' AS column_b, regr_count(area::DOUBLE, price::DOUBLE) AS n,
         CASE WHEN regr_count(area::DOUBLE, price::DOUBLE) >= 2 AND regr_sxx(area::DOUBLE, price::DOUBLE) > 0 AND regr_syy(area::DOUBLE, price::DOUBLE) > 0
              THEN regr_sxy(area::DOUBLE, price::DOUBLE) / sqrt(regr_sxx(area::DOUBLE, price::DOUBLE) * regr_syy(area::DOUBLE, price::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'area' AS column_a, 'price_per_sqft' AS column_b, regr_count(area::DOUBLE, price_per_sqft::DOUBLE) AS n,
         CASE WHEN regr_count(area::DOUBLE, price_per_sqft::DOUBLE) >= 2 AND regr_sxx(area::DOUBLE, price_per_sqft::DOUBLE) > 0 AND regr_syy(area::DOUBLE, price_per_sqft::DOUBLE) > 0
              THEN regr_sxy(area::DOUBLE, price_per_sqft::DOUBLE) / sqrt(regr_sxx(area::DOUBLE, price_per_sqft::DOUBLE) * regr_syy(area::DOUBLE, price_per_sqft::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'area' AS column_a, 'area' AS column_b, regr_count(area::DOUBLE, area::DOUBLE) AS n,
         CASE WHEN regr_count(area::DOUBLE, area::DOUBLE) >= 2 AND regr_sxx(area::DOUBLE, area::DOUBLE) > 0 AND regr_syy(area::DOUBLE, area::DOUBLE) > 0
              THEN regr_sxy(area::DOUBLE, area::DOUBLE) / sqrt(regr_sxx(area::DOUBLE, area::DOUBLE) * regr_syy(area::DOUBLE, area::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'area' AS column_a, 'bedRoom' AS column_b, regr_count(area::DOUBLE, bedRoom::DOUBLE) AS n,
         CASE WHEN regr_count(area::DOUBLE, bedRoom::DOUBLE) >= 2 AND regr_sxx(area::DOUBLE, bedRoom::DOUBLE) > 0 AND regr_syy(area::DOUBLE, bedRoom::DOUBLE) > 0
              THEN regr_sxy(area::DOUBLE, bedRoom::DOUBLE) / sqrt(regr_sxx(area::DOUBLE, bedRoom::DOUBLE) * regr_syy(area::DOUBLE, bedRoom::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'area' AS column_a, 'bathroom' AS column_b, regr_count(area::DOUBLE, bathroom::DOUBLE) AS n,
         CASE WHEN regr_count(area::DOUBLE, bathroom::DOUBLE) >= 2 AND regr_sxx(area::DOUBLE, bathroom::DOUBLE) > 0 AND regr_syy(area::DOUBLE, bathroom::DOUBLE) > 0
              THEN regr_sxy(area::DOUBLE, bathroom::DOUBLE) / sqrt(regr_sxx(area::DOUBLE, bathroom::DOUBLE) * regr_syy(area::DOUBLE, bathroom::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'area' AS column_a, 'floorNum' AS column_b, regr_count(area::DOUBLE, floorNum::DOUBLE) AS n,
         CASE WHEN regr_count(area::DOUBLE, floorNum::DOUBLE) >= 2 AND regr_sxx(area::DOUBLE, floorNum::DOUBLE) > 0 AND regr_syy(area::DOUBLE, floorNum::DOUBLE) > 0
              THEN regr_sxy(area::DOUBLE, floorNum::DOUBLE) / sqrt(regr_sxx(area::DOUBLE, floorNum::DOUBLE) * regr_syy(area::DOUBLE, floorNum::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'bedRoom' AS column_a, 'price' AS column_b, regr_count(bedRoom::DOUBLE, price::DOUBLE) AS n,
         CASE WHEN regr_count(bedRoom::DOUBLE, price::DOUBLE) >= 2 AND regr_sxx(bedRoom::DOUBLE, price::DOUBLE) > 0 AND regr_syy(bedRoom::DOUBLE, price::DOUBLE) > 0
              THEN regr_sxy(bedRoom::DOUBLE, price::DOUBLE) / sqrt(regr_sxx(bedRoom::DOUBLE, price::DOUBLE) * regr_syy(bedRoom::DOUBLE, price::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'bedRoom' AS column_a, 'price_per_sqft' AS column_b, regr_count(bedRoom::DOUBLE, price_per_sqft::DOUBLE) AS n,
         CASE WHEN regr_count(bedRoom::DOUBLE, price_per_sqft::DOUBLE) >= 2 AND regr_sxx(bedRoom::DOUBLE, price_per_sqft::DOUBLE) > 0 AND regr_syy(bedRoom::DOUBLE, price_per_sqft::DOUBLE) > 0
              THEN regr_sxy(bedRoom::DOUBLE, price_per_sqft::DOUBLE) / sqrt(regr_sxx(bedRoom::DOUBLE, price_per_sqft::DOUBLE) * regr_syy(bedRoom::DOUBLE, price_per_sqft::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'bedRoom' AS column_a, 'area' AS column_b, regr_count(bedRoom::DOUBLE, area::DOUBLE) AS n,
         CASE WHEN regr_count(bedRoom::DOUBLE, area::DOUBLE) >= 2 AND regr_sxx(bedRoom::DOUBLE, area::DOUBLE) > 0 AND regr_syy(bedRoom::DOUBLE, area::DOUBLE) > 0
              THEN regr_sxy(bedRoom::DOUBLE, area::DOUBLE) / sqrt(regr_sxx(bedRoom::DOUBLE, area::DOUBLE) * regr_syy(bedRoom::DOUBLE, area::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'bedRoom' AS column_a, 'bedRoom' AS column_b, regr_count(bedRoom::DOUBLE, bedRoom::DOUBLE) AS n,
         CASE WHEN regr_count(bedRoom::DOUBLE, bedRoom::DOUBLE) >= 2 AND regr_sxx(bedRoom::DOUBLE, bedRoom::DOUBLE) > 0 AND regr_syy(bedRoom::DOUBLE, bedRoom::DOUBLE) > 0
              THEN regr_sxy(bedRoom::DOUBLE, bedRoom::DOUBLE) / sqrt(regr_sxx(bedRoom::DOUBLE, bedRoom::DOUBLE) * regr_syy(bedRoom::DOUBLE, bedRoom::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'bedRoom' AS column_a, 'bathroom' AS column_b, regr_count(bedRoom::DOUBLE, bathroom::DOUBLE) AS n,
         CASE WHEN regr_count(bedRoom::DOUBLE, bathroom::DOUBLE) >= 2 AND regr_sxx(bedRoom::DOUBLE, bathroom::DOUBLE) > 0 AND regr_syy(bedRoom::DOUBLE, bathroom::DOUBLE) > 0
              THEN regr_sxy(bedRoom::DOUBLE, bathroom::DOUBLE) / sqrt(regr_sxx(bedRoom::DOUBLE, bathroom::DOUBLE) * regr_syy(bedRoom::DOUBLE, bathroom::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'bedRoom' AS column_a, 'floorNum' AS column_b, regr_count(bedRoom::DOUBLE, floorNum::DOUBLE) AS n,
         CASE WHEN regr_count(bedRoom::DOUBLE, floorNum::DOUBLE) >= 2 AND regr_sxx(bedRoom::DOUBLE, floorNum::DOUBLE) > 0 AND regr_syy(bedRoom::DOUBLE, floorNum::DOUBLE) > 0
              THEN regr_sxy(bedRoom::DOUBLE, floorNum::DOUBLE) / sqrt(regr_sxx(bedRoom::DOUBLE, floorNum::DOUBLE) * regr_syy(bedRoom::DOUBLE, floorNum::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'bathroom' AS column_a, 'price' AS column_b, regr_count(bathroom::DOUBLE, price::DOUBLE) AS n,
         CASE WHEN regr_count(bathroom::DOUBLE, price::DOUBLE) >= 2 AND regr_sxx(bathroom::DOUBLE, price::DOUBLE) > 0 AND regr_syy(bathroom::DOUBLE, price::DOUBLE) > 0
              THEN regr_sxy(bathroom::DOUBLE, price::DOUBLE) / sqrt(regr_sxx(bathroom::DOUBLE, price::DOUBLE) * regr_syy(bathroom::DOUBLE, price::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'bathroom' AS column_a, 'price_per_sqft' AS column_b, regr_count(bathroom::DOUBLE, price_per_sqft::DOUBLE) AS n,
         CASE WHEN regr_count(bathroom::DOUBLE, price_per_sqft::DOUBLE) >= 2 AND regr_sxx(bathroom::DOUBLE, price_per_sqft::DOUBLE) > 0 AND regr_syy(bathroom::DOUBLE, price_per_sqft::DOUBLE) > 0
              THEN regr_sxy(bathroom::DOUBLE, price_per_sqft::DOUBLE) / sqrt(regr_sxx(bathroom::DOUBLE, price_per_sqft::DOUBLE) * regr_syy(bathroom::DOUBLE, price_per_sqft::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'bathroom' AS column_a, 'area' AS column_b, regr_count(bathroom::DOUBLE, area::DOUBLE) AS n,
         CASE WHEN regr_count(bathroom::DOUBLE, area::DOUBLE) >= 2 AND regr_sxx(bathroom::DOUBLE, area::DOUBLE) > 0 AND regr_syy(bathroom::DOUBLE, area::DOUBLE) > 0
              THEN regr_sxy(bathroom::DOUBLE, area::DOUBLE) / sqrt(regr_sxx(bathroom::DOUBLE, area::DOUBLE) * regr_syy(bathroom::DOUBLE, area::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'bathroom' AS column_a, 'bedRoom' AS column_b, regr_count(bathroom::DOUBLE, bedRoom::DOUBLE) AS n,
         CASE WHEN regr_count(bathroom::DOUBLE, bedRoom::DOUBLE) >= 2 AND regr_sxx(bathroom::DOUBLE, bedRoom::DOUBLE) > 0 AND regr_syy(bathroom::DOUBLE, bedRoom::DOUBLE) > 0
              THEN regr_sxy(bathroom::DOUBLE, bedRoom::DOUBLE) / sqrt(regr_sxx(bathroom::DOUBLE, bedRoom::DOUBLE) * regr_syy(bathroom::DOUBLE, bedRoom::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'bathroom' AS column_a, 'bathroom' AS column_b, regr_count(bathroom::DOUBLE, bathroom::DOUBLE) AS n,
         CASE WHEN regr_count(bathroom::DOUBLE, bathroom::DOUBLE) >= 2 AND regr_sxx(bathroom::DOUBLE, bathroom::DOUBLE) > 0 AND regr_syy(bathroom::DOUBLE, bathroom::DOUBLE) > 0
              THEN regr_sxy(bathroom::DOUBLE, bathroom::DOUBLE) / sqrt(regr_sxx(bathroom::DOUBLE, bathroom::DOUBLE) * regr_syy(bathroom::DOUBLE, bathroom::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'bathroom' AS column_a, 'floorNum' AS column_b, regr_count(bathroom::DOUBLE, floorNum::DOUBLE) AS n,
         CASE WHEN regr_count(bathroom::DOUBLE, floorNum::DOUBLE) >= 2 AND regr_sxx(bathroom::DOUBLE, floorNum::DOUBLE) > 0 AND regr_syy(bathroom::DOUBLE, floorNum::DOUBLE) > 0
              THEN regr_sxy(bathroom::DOUBLE, floorNum::DOUBLE) / sqrt(regr_sxx(bathroom::DOUBLE, floorNum::DOUBLE) * regr_syy(bathroom::DOUBLE, floorNum::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'floorNum' AS column_a, 'price' AS column_b, regr_count(floorNum::DOUBLE, price::DOUBLE) AS n,
         CASE WHEN regr_count(floorNum::DOUBLE, price::DOUBLE) >= 2 AND regr_sxx(floorNum::DOUBLE, price::DOUBLE) > 0 AND regr_syy(floorNum::DOUBLE, price::DOUBLE) > 0
              THEN regr_sxy(floorNum::DOUBLE, price::DOUBLE) / sqrt(regr_sxx(floorNum::DOUBLE, price::DOUBLE) * regr_syy(floorNum::DOUBLE, price::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'floorNum' AS column_a, 'price_per_sqft' AS column_b, regr_count(floorNum::DOUBLE, price_per_sqft::DOUBLE) AS n,
         CASE WHEN regr_count(floorNum::DOUBLE, price_per_sqft::DOUBLE) >= 2 AND regr_sxx(floorNum::DOUBLE, price_per_sqft::DOUBLE) > 0 AND regr_syy(floorNum::DOUBLE, price_per_sqft::DOUBLE) > 0
              THEN regr_sxy(floorNum::DOUBLE, price_per_sqft::DOUBLE) / sqrt(regr_sxx(floorNum::DOUBLE, price_per_sqft::DOUBLE) * regr_syy(floorNum::DOUBLE, price_per_sqft::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'floorNum' AS column_a, 'area' AS column_b, regr_count(floorNum::DOUBLE, area::DOUBLE) AS n,
         CASE WHEN regr_count(floorNum::DOUBLE, area::DOUBLE) >= 2 AND regr_sxx(floorNum::DOUBLE, area::DOUBLE) > 0 AND regr_syy(floorNum::DOUBLE, area::DOUBLE) > 0
              THEN regr_sxy(floorNum::DOUBLE, area::DOUBLE) / sqrt(regr_sxx(floorNum::DOUBLE, area::DOUBLE) * regr_syy(floorNum::DOUBLE, area::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'floorNum' AS column_a, 'bedRoom' AS column_b, regr_count(floorNum::DOUBLE, bedRoom::DOUBLE) AS n,
         CASE WHEN regr_count(floorNum::DOUBLE, bedRoom::DOUBLE) >= 2 AND regr_sxx(floorNum::DOUBLE, bedRoom::DOUBLE) > 0 AND regr_syy(floorNum::DOUBLE, bedRoom::DOUBLE) > 0
              THEN regr_sxy(floorNum::DOUBLE, bedRoom::DOUBLE) / sqrt(regr_sxx(floorNum::DOUBLE, bedRoom::DOUBLE) * regr_syy(floorNum::DOUBLE, bedRoom::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'floorNum' AS column_a, 'bathroom' AS column_b, regr_count(floorNum::DOUBLE, bathroom::DOUBLE) AS n,
         CASE WHEN regr_count(floorNum::DOUBLE, bathroom::DOUBLE) >= 2 AND regr_sxx(floorNum::DOUBLE, bathroom::DOUBLE) > 0 AND regr_syy(floorNum::DOUBLE, bathroom::DOUBLE) > 0
              THEN regr_sxy(floorNum::DOUBLE, bathroom::DOUBLE) / sqrt(regr_sxx(floorNum::DOUBLE, bathroom::DOUBLE) * regr_syy(floorNum::DOUBLE, bathroom::DOUBLE)) END AS correlation
  FROM listings
UNION ALL
  SELECT 'floorNum' AS column_a, 'floorNum' AS column_b, regr_count(floorNum::DOUBLE, floorNum::DOUBLE) AS n,
         CASE WHEN regr_count(floorNum::DOUBLE, floorNum::DOUBLE) >= 2 AND regr_sxx(floorNum::DOUBLE, floorNum::DOUBLE) > 0 AND regr_syy(floorNum::DOUBLE, floorNum::DOUBLE) > 0
              THEN regr_sxy(floorNum::DOUBLE, floorNum::DOUBLE) / sqrt(regr_sxx(floorNum::DOUBLE, floorNum::DOUBLE) * regr_syy(floorNum::DOUBLE, floorNum::DOUBLE)) END AS correlation
  FROM listings
