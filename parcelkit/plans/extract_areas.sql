WITH @listings_cte,
raw_areas AS (
  SELECT property_id, property_type, areaWithType, area,
         TRY_CAST(NULLIF(regexp_extract(areaWithType, 'Super Built up area ([0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE) AS s0,
         TRY_CAST(NULLIF(regexp_extract(areaWithType, 'Built Up area\s*:\s*([0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE) AS b0,
         TRY_CAST(NULLIF(regexp_extract(areaWithType, 'Carpet area\s*:\s*([0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE) AS c0,
         TRY_CAST(NULLIF(regexp_extract(areaWithType, 'Plot area ([0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE) AS p0
  FROM listings
),
conv_areas AS (
  SELECT property_id, property_type, area, p0,
         CASE WHEN s0 IS NULL THEN NULL
         WHEN strpos(areaWithType, CAST(s0 AS VARCHAR) || ' (') > 0
              AND regexp_matches(substr(areaWithType, strpos(areaWithType, CAST(s0 AS VARCHAR) || ' (') + length(CAST(s0 AS VARCHAR)) + 2), '^([0-9]+(\.[0-9]+)?) sq\.m\.\)')
         THEN CAST(regexp_extract(substr(areaWithType, strpos(areaWithType, CAST(s0 AS VARCHAR) || ' (') + length(CAST(s0 AS VARCHAR)) + 2), '^([0-9]+(\.[0-9]+)?) sq\.m\.\)', 1) AS DOUBLE) * 10.7639
         ELSE s0 END AS super_built_up_area,
         CASE WHEN b0 IS NULL THEN NULL
         WHEN strpos(areaWithType, CAST(b0 AS VARCHAR) || ' (') > 0
              AND regexp_matches(substr(areaWithType, strpos(areaWithType, CAST(b0 AS VARCHAR) || ' (') + length(CAST(b0 AS VARCHAR)) + 2), '^([0-9]+(\.[0-9]+)?) sq\.m\.\)')
         THEN CAST(regexp_extract(substr(areaWithType, strpos(areaWithType, CAST(b0 AS VARCHAR) || ' (') + length(CAST(b0 AS VARCHAR)) + 2), '^([0-9]+(\.[0-9]+)?) sq\.m\.\)', 1) AS DOUBLE) * 10.7639
         ELSE b0 END AS b1,
         CASE WHEN c0 IS NULL THEN NULL
         WHEN strpos(areaWithType, CAST(c0 AS VARCHAR) || ' (') > 0
              AND regexp_matches(substr(areaWithType, strpos(areaWithType, CAST(c0 AS VARCHAR) || ' (') + length(CAST(c0 AS VARCHAR)) + 2), '^([0-9]+(\.[0-9]+)?) sq\.m\.\)')
         THEN CAST(regexp_extract(substr(areaWithType, strpos(areaWithType, CAST(c0 AS VARCHAR) || ' (') + length(CAST(c0 AS VARCHAR)) + 2), '^([0-9]+(\.[0-9]+)?) sq\.m\.\)', 1) AS DOUBLE) * 10.7639
         ELSE c0 END AS carpet_area
  FROM raw_areas
),
areas AS (
  SELECT property_id, property_type, super_built_up_area,
         CASE WHEN super_built_up_area IS NULL AND b1 IS NULL AND carpet_area IS NULL THEN
              CASE WHEN round_even(area / NULLIF(p0, 0), 0) = 9 THEN p0 * 9
                   WHEN round_even(area / NULLIF(p0, 0), 0) = 11 THEN p0 * 10.7
                   ELSE p0 END
              ELSE b1 END AS built_up_area,
         carpet_area
  FROM conv_areas
)
SELECT property_id, property_type, super_built_up_area, built_up_area, carpet_area FROM areas
