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
items AS (SELECT property_id, property_type, list_distinct(list_transform(regexp_extract_all(CASE WHEN starts_with(ltrim(features_f), '[') THEN features_f END, $$'[^']*'|"[^"]*"$$), lambda x: x[2:-2])) AS l FROM filled)
SELECT DISTINCT property_id, property_type, unnest(l) AS amenity FROM items
