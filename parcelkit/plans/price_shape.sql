WITH @listings_cte
  SELECT 'raw' AS transform, n,
         CASE WHEN n >= 3 AND m2 > 0 THEN (m3 / pow(m2, 1.5)) * sqrt(n * (n - 1)) / (n - 2) END AS skewness,
         CASE WHEN n >= 4 AND m2 > 0 THEN ((n + 1) * (m4 / (m2 * m2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)) END AS kurtosis
  FROM (
    SELECT count(x) AS n, avg(pow(x - mu, 2)) AS m2, avg(pow(x - mu, 3)) AS m3, avg(pow(x - mu, 4)) AS m4
    FROM (SELECT price AS x, avg(price) OVER () AS mu FROM listings WHERE price IS NOT NULL)
  )
UNION ALL
  SELECT 'log1p' AS transform, n,
         CASE WHEN n >= 3 AND m2 > 0 THEN (m3 / pow(m2, 1.5)) * sqrt(n * (n - 1)) / (n - 2) END AS skewness,
         CASE WHEN n >= 4 AND m2 > 0 THEN ((n + 1) * (m4 / (m2 * m2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)) END AS kurtosis
  FROM (
    SELECT count(x) AS n, avg(pow(x - mu, 2)) AS m2, avg(pow(x - mu, 3)) AS m3, avg(pow(x - mu, 4)) AS m4
    FROM (SELECT ln(1 + price) AS x, avg(ln(1 + price)) OVER () AS mu FROM listings WHERE price IS NOT NULL)
  )
