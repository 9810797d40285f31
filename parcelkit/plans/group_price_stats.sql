WITH @listings_cte
  SELECT 'property_type' AS group_column, CAST(property_type AS VARCHAR) AS group_value, count(*) AS n,
         avg(price) AS mean_price, quantile_cont(price, 0.5) AS median_price,
         avg(price_per_sqft) AS mean_rate, quantile_cont(price_per_sqft, 0.5) AS median_rate
  FROM listings WHERE property_type IS NOT NULL GROUP BY property_type
UNION ALL
  SELECT 'bedRoom' AS group_column, CAST(bedRoom AS VARCHAR) AS group_value, count(*) AS n,
         avg(price) AS mean_price, quantile_cont(price, 0.5) AS median_price,
         avg(price_per_sqft) AS mean_rate, quantile_cont(price_per_sqft, 0.5) AS median_rate
  FROM listings WHERE bedRoom IS NOT NULL GROUP BY bedRoom
UNION ALL
  SELECT 'agePossession' AS group_column, CAST(agePossession AS VARCHAR) AS group_value, count(*) AS n,
         avg(price) AS mean_price, quantile_cont(price, 0.5) AS median_price,
         avg(price_per_sqft) AS mean_rate, quantile_cont(price_per_sqft, 0.5) AS median_rate
  FROM listings WHERE agePossession IS NOT NULL GROUP BY agePossession
UNION ALL
  SELECT 'sector' AS group_column, CAST(sector AS VARCHAR) AS group_value, count(*) AS n,
         avg(price) AS mean_price, quantile_cont(price, 0.5) AS median_price,
         avg(price_per_sqft) AS mean_rate, quantile_cont(price_per_sqft, 0.5) AS median_rate
  FROM listings WHERE sector IS NOT NULL GROUP BY sector
