WITH @listings_cte,
flagged AS (
  SELECT f.*,
         EXISTS (SELECT 1 FROM listings l WHERE l.property_id = f.property_id) AS matched,
         coalesce(f.action = 'set', false) AND EXISTS (
           SELECT 1 FROM ad_fixes g
           WHERE g.action = 'set' AND g.property_id = f.property_id AND g.field = f.field
             AND (g.noted_at > f.noted_at OR (g.noted_at = f.noted_at AND g.fix_id > f.fix_id))) AS superseded,
         coalesce(f.action = 'set', false) AND NOT coalesce(regexp_matches(trim(f.value), '^[0-9]'), false) AS lacks_number,
         EXISTS (SELECT 1 FROM ad_fixes g WHERE g.action = 'drop' AND g.property_id = f.property_id) AS dropped
  FROM ad_fixes f
)
SELECT fix_id, property_id, action, field, value, matched, superseded, lacks_number,
       coalesce(matched AND (action = 'drop' OR (action = 'set' AND NOT superseded AND NOT lacks_number AND NOT dropped
         AND field IN ('area', 'bedRoom', 'price', 'carpet_area', 'floorNum', 'built_up_area'))), false) AS applied
FROM flagged
