WITH @listings_cte,
vals AS (SELECT price AS x FROM listings WHERE price IS NOT NULL),
st AS (SELECT count(*) AS n, stddev_samp(x) AS s, min(x) AS a, max(x) AS b FROM vals),
bw AS (SELECT n, s * pow(n, -0.2) AS h, a, b FROM st WHERE n >= 2),
grid AS (SELECT CAST(k AS INTEGER) AS point, a + k * (b - a) / 199 AS gx, n, h FROM bw, range(0, 200) t(k) WHERE h > 0)
SELECT point, gx AS x, sum(exp(-0.5 * pow((gx - x) / h, 2)) / sqrt(2 * pi())) / (n * h) AS density
FROM grid, vals GROUP BY point, gx, n, h
