WITH @listings_cte
  SELECT '0-1' AS bin, 0.0::DOUBLE AS lower, 1.0::DOUBLE AS upper, (SELECT count(*) FROM listings WHERE price >= 0 AND price < 1) AS rows
UNION ALL
  SELECT '1-2' AS bin, 1.0::DOUBLE AS lower, 2.0::DOUBLE AS upper, (SELECT count(*) FROM listings WHERE price >= 1 AND price < 2) AS rows
UNION ALL
  SELECT '2-3' AS bin, 2.0::DOUBLE AS lower, 3.0::DOUBLE AS upper, (SELECT count(*) FROM listings WHERE price >= 2 AND price < 3) AS rows
UNION ALL
  SELECT '3-5' AS bin, 3.0::DOUBLE AS lower, 5.0::DOUBLE AS upper, (SELECT count(*) FROM listings WHERE price >= 3 AND price < 5) AS rows
UNION ALL
  SELECT '5-10' AS bin, 5.0::DOUBLE AS lower, 10.0::DOUBLE AS upper, (SELECT count(*) FROM listings WHERE price >= 5 AND price < 10) AS rows
UNION ALL
  SELECT '10-20' AS bin, 10.0::DOUBLE AS lower, 20.0::DOUBLE AS upper, (SELECT count(*) FROM listings WHERE price >= 10 AND price < 20) AS rows
UNION ALL
  SELECT '20-50' AS bin, 20.0::DOUBLE AS lower, 50.0::DOUBLE AS upper, (SELECT count(*) FROM listings WHERE price >= 20 AND price < 50) AS rows
