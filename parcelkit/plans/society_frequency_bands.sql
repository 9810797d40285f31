WITH @listings_cte
  SELECT 'society' AS column_name, 'Very High (>100)' AS band, (SELECT count(*) FROM (SELECT society, count(*) AS n FROM listings WHERE society IS NOT NULL GROUP BY society) WHERE n > 100) AS values
UNION ALL
  SELECT 'society' AS column_name, 'High (50-100)' AS band, (SELECT count(*) FROM (SELECT society, count(*) AS n FROM listings WHERE society IS NOT NULL GROUP BY society) WHERE n BETWEEN 50 AND 100) AS values
UNION ALL
  SELECT 'society' AS column_name, 'Average (10-49)' AS band, (SELECT count(*) FROM (SELECT society, count(*) AS n FROM listings WHERE society IS NOT NULL GROUP BY society) WHERE n BETWEEN 10 AND 49) AS values
UNION ALL
  SELECT 'society' AS column_name, 'Low (2-9)' AS band, (SELECT count(*) FROM (SELECT society, count(*) AS n FROM listings WHERE society IS NOT NULL GROUP BY society) WHERE n BETWEEN 2 AND 9) AS values
UNION ALL
  SELECT 'society' AS column_name, 'Very Low (1)' AS band, (SELECT count(*) FROM (SELECT society, count(*) AS n FROM listings WHERE society IS NOT NULL GROUP BY society) WHERE n = 1) AS values
UNION ALL
  SELECT 'sector' AS column_name, 'Very High (>100)' AS band, (SELECT count(*) FROM (SELECT sector, count(*) AS n FROM listings WHERE sector IS NOT NULL GROUP BY sector) WHERE n > 100) AS values
UNION ALL
  SELECT 'sector' AS column_name, 'High (50-100)' AS band, (SELECT count(*) FROM (SELECT sector, count(*) AS n FROM listings WHERE sector IS NOT NULL GROUP BY sector) WHERE n BETWEEN 50 AND 100) AS values
UNION ALL
  SELECT 'sector' AS column_name, 'Average (10-49)' AS band, (SELECT count(*) FROM (SELECT sector, count(*) AS n FROM listings WHERE sector IS NOT NULL GROUP BY sector) WHERE n BETWEEN 10 AND 49) AS values
UNION ALL
  SELECT 'sector' AS column_name, 'Low (2-9)' AS band, (SELECT count(*) FROM (SELECT sector, count(*) AS n FROM listings WHERE sector IS NOT NULL GROUP BY sector) WHERE n BETWEEN 2 AND 9) AS values
UNION ALL
  SELECT 'sector' AS column_name, 'Very Low (1)' AS band, (SELECT count(*) FROM (SELECT sector, count(*) AS n FROM listings WHERE sector IS NOT NULL GROUP BY sector) WHERE n = 1) AS values
