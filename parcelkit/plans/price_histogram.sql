WITH @listings_cte,
rng AS (SELECT min(price) AS a, max(price) AS b FROM listings WHERE price IS NOT NULL),
binned AS (
  SELECT CASE WHEN b = a THEN 0 ELSE least(CAST(floor((price - a) / ((b - a) / 50)) AS INTEGER), 49) END AS bin
  FROM listings, rng WHERE price IS NOT NULL
),
counts AS (SELECT bin, count(*) AS rows FROM binned GROUP BY bin),
grid AS (SELECT CAST(g AS INTEGER) AS bin, a, b FROM rng, range(0, 50) t(g) WHERE a IS NOT NULL)
SELECT grid.bin, a + grid.bin * (b - a) / 50 AS lower, a + (grid.bin + 1) * (b - a) / 50 AS upper, coalesce(rows, 0) AS rows
FROM grid LEFT JOIN counts ON grid.bin = counts.bin
