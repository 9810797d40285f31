WITH raw AS (
  SELECT society FROM flat_ads WHERE property_id <> 'property_id'
  UNION ALL
  SELECT society FROM house_ads WHERE property_id <> 'property_id'
)
SELECT society AS raw,
       lower(trim(regexp_replace(replace(replace(regexp_replace(society, '[0-9]+(\.[0-9]+)? ?★', '', 'g'), chr(8203), ''), chr(160), ' '), '\s+', ' ', 'g'))) AS cleaned,
       count(*) AS rows
FROM raw WHERE society IS NOT NULL GROUP BY society
