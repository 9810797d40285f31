WITH @listings_cte,
scrapes AS (
  SELECT property_type, property_id, sector, scraped_at, price, price_per_sqft FROM flat_typed
  UNION ALL
  SELECT property_type, property_id, sector, scraped_at, price, price_per_sqft FROM house_typed
),
monthly AS (
  SELECT *, CAST(date_trunc('month', scraped_at) AS DATE) AS month FROM scrapes
  WHERE scraped_at IS NOT NULL AND sector IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY property_type, property_id, sector, date_trunc('month', scraped_at)
                             ORDER BY scraped_at DESC, price NULLS LAST, price_per_sqft NULLS LAST) = 1
)
SELECT sector, month, count(*) AS n, avg(price) AS mean_price, avg(price_per_sqft) AS mean_rate
FROM monthly GROUP BY sector, month
