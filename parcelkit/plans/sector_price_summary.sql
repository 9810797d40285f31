WITH @listings_cte,
per_sector AS (
  SELECT sector,
         TRY_CAST(regexp_extract(sector, '([0-9]+)', 1) AS INTEGER) AS sector_number,
         count(*) AS n, avg(price) AS mean_price, avg(price_per_sqft) AS mean_rate
  FROM listings WHERE sector IS NOT NULL GROUP BY sector
)
SELECT CAST(row_number() OVER (ORDER BY sector_number ASC NULLS LAST, sector) AS INTEGER) AS position,
       sector, sector_number, n, mean_price, mean_rate
FROM per_sector
