WITH @listings_cte
SELECT CAST(row_number() OVER (ORDER BY sector) AS INTEGER) AS position, sector
FROM (SELECT DISTINCT sector FROM listings WHERE sector IS NOT NULL)
