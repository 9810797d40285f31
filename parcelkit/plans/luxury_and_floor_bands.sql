WITH @listings_cte,
proj AS (
  SELECT lower(trim(regexp_replace(replace(replace(regexp_replace(PropertyName, '[0-9]+(\.[0-9]+)? ?★', '', 'g'), chr(8203), ''), chr(160), ' '), '\s+', ' ', 'g'))) AS pname,
         min(TopFacilities) AS facilities
  FROM projects WHERE PropertyName <> 'PropertyName' GROUP BY 1
),
filled AS (
  SELECT l.*, coalesce(l.features, CASE WHEN l.society IS NOT NULL THEN p.facilities END) AS features_f,
         (l.features IS NULL AND l.society IS NOT NULL AND p.facilities IS NOT NULL) AS filled
  FROM listings l LEFT JOIN proj p ON l.features IS NULL AND l.society = p.pname
),
items AS (SELECT property_id, property_type, floorNum, list_transform(regexp_extract_all(CASE WHEN starts_with(ltrim(features_f), '[') THEN features_f END, $$'[^']*'|"[^"]*"$$), lambda x: x[2:-2]) AS l FROM filled),
dist AS (SELECT DISTINCT property_id, property_type, unnest(l) AS amenity FROM items),
scores AS (
  SELECT d.property_id, d.property_type, sum(coalesce(w.weight, 0)) AS s
  FROM dist d LEFT JOIN amenity_weights w ON w.amenity = d.amenity GROUP BY 1, 2
),
lux AS (
  SELECT i.property_id, i.property_type, i.floorNum, CAST(coalesce(s.s, 0) AS INTEGER) AS luxury_score
  FROM items i LEFT JOIN scores s ON s.property_id = i.property_id AND s.property_type = i.property_type
)
SELECT property_id, property_type, luxury_score,
       CASE WHEN luxury_score >= 0 AND luxury_score < 50 THEN 'Low'
            WHEN luxury_score >= 50 AND luxury_score < 150 THEN 'Medium'
            WHEN luxury_score >= 150 AND luxury_score <= 175 THEN 'High' END AS luxury_category,
       floorNum,
       CASE WHEN floorNum BETWEEN -1 AND 2 THEN 'Low Floor'
            WHEN floorNum BETWEEN 3 AND 10 THEN 'Mid Floor'
            WHEN floorNum BETWEEN 11 AND 51 THEN 'High Floor' END AS floor_category
FROM lux
