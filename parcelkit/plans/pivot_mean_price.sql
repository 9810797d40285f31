WITH @listings_cte,
a AS (SELECT DISTINCT agePossession FROM listings WHERE agePossession IS NOT NULL),
b AS (SELECT DISTINCT bedRoom FROM listings WHERE bedRoom IS NOT NULL),
cells AS (SELECT agePossession, bedRoom, count(price) AS n, avg(price) AS mean_price FROM listings
          WHERE agePossession IS NOT NULL AND bedRoom IS NOT NULL GROUP BY 1, 2)
SELECT a.agePossession, b.bedRoom, coalesce(cells.n, 0) AS n, cells.mean_price
FROM a CROSS JOIN b LEFT JOIN cells ON cells.agePossession = a.agePossession AND cells.bedRoom = b.bedRoom
