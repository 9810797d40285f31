WITH @listings_cte,
stacked AS (
  SELECT 'property_type' AS column_name, CAST(property_type AS VARCHAR) AS value FROM listings WHERE property_type IS NOT NULL
  UNION ALL
  SELECT 'sector' AS column_name, CAST(sector AS VARCHAR) AS value FROM listings WHERE sector IS NOT NULL
  UNION ALL
  SELECT 'society' AS column_name, CAST(society AS VARCHAR) AS value FROM listings WHERE society IS NOT NULL
  UNION ALL
  SELECT 'balcony' AS column_name, CAST(balcony AS VARCHAR) AS value FROM listings WHERE balcony IS NOT NULL
  UNION ALL
  SELECT 'agePossession' AS column_name, CAST(agePossession AS VARCHAR) AS value FROM listings WHERE agePossession IS NOT NULL
  UNION ALL
  SELECT 'facing' AS column_name, CAST(facing AS VARCHAR) AS value FROM listings WHERE facing IS NOT NULL
),
counts AS (SELECT column_name, value, count(*) AS rows FROM stacked GROUP BY 1, 2)
SELECT column_name, value, rows, rows::DOUBLE / sum(rows) OVER (PARTITION BY column_name) AS share FROM counts
