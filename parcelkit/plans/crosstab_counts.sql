WITH @listings_cte
  SELECT 'bedRoom' AS pair, r.row_value, t.property_type,
         (SELECT count(*) FROM listings l WHERE CAST(l.bedRoom AS VARCHAR) = r.row_value AND l.property_type = t.property_type) AS rows
  FROM (SELECT DISTINCT CAST(bedRoom AS VARCHAR) AS row_value FROM listings WHERE bedRoom IS NOT NULL) r,
       (SELECT DISTINCT property_type FROM listings WHERE property_type IS NOT NULL) t
UNION ALL
  SELECT 'agePossession' AS pair, r.row_value, t.property_type,
         (SELECT count(*) FROM listings l WHERE CAST(l.agePossession AS VARCHAR) = r.row_value AND l.property_type = t.property_type) AS rows
  FROM (SELECT DISTINCT CAST(agePossession AS VARCHAR) AS row_value FROM listings WHERE agePossession IS NOT NULL) r,
       (SELECT DISTINCT property_type FROM listings WHERE property_type IS NOT NULL) t
