WITH cat AS (
  SELECT PropertyName AS project, min(PriceDetails) AS pd, min(LocationAdvantages) AS la
  FROM projects WHERE PropertyName <> 'PropertyName' GROUP BY 1
),
ok AS (SELECT project, pd FROM cat WHERE starts_with(trim(pd), '{') AND ends_with(trim(pd), '}')),
e AS (
  SELECT project,
         regexp_extract_all(pd, $$('[^']*'|"[^"]*")\s*:\s*\{([^{}]*)\}$$, 1) AS ks,
         regexp_extract_all(pd, $$('[^']*'|"[^"]*")\s*:\s*\{([^{}]*)\}$$, 2) AS bs
  FROM ok
),
r AS (SELECT project, unnest(ks) AS k, unnest(bs) AS b, generate_subscripts(ks, 1) AS pos FROM e),
f AS (
  SELECT project, pos, k[2:-2] AS config,
         NULLIF(regexp_extract(b, $$'building_type'\s*:\s*('[^']*'|"[^"]*")$$, 1), '')[2:-2] AS building_type,
         NULLIF(regexp_extract(b, $$'area'\s*:\s*('[^']*'|"[^"]*")$$, 1), '')[2:-2] AS area,
         NULLIF(regexp_extract(b, $$'price-range'\s*:\s*('[^']*'|"[^"]*")$$, 1), '')[2:-2] AS price_range
  FROM r
  QUALIFY row_number() OVER (PARTITION BY project, config ORDER BY pos) = 1
),
s AS (
  SELECT project, config, building_type,
         string_split_regex(trim(regexp_replace(regexp_replace(area, ',', '', 'g'), ' ?sq\.ft\.', '', 'g')), '\s*-\s*') AS a,
         string_split_regex(trim(replace(price_range, '₹', '')), '\s*-\s*') AS p
  FROM f
),
v AS (
  SELECT project, config, building_type, len(a) AS na, TRY_CAST(trim(a[1]) AS DOUBLE) AS a1, TRY_CAST(trim(a[2]) AS DOUBLE) AS a2,
         len(p) AS np,
         TRY_CAST(regexp_extract(p[1], '^\s*([0-9]+(\.[0-9]+)?)\s*(Cr|L)?\s*$', 1) AS DOUBLE) AS v1, regexp_extract(p[1], '^\s*([0-9]+(\.[0-9]+)?)\s*(Cr|L)?\s*$', 3) AS u1,
         TRY_CAST(regexp_extract(p[2], '^\s*([0-9]+(\.[0-9]+)?)\s*(Cr|L)?\s*$', 1) AS DOUBLE) AS v2, regexp_extract(p[2], '^\s*([0-9]+(\.[0-9]+)?)\s*(Cr|L)?\s*$', 3) AS u2
  FROM s
),
w AS (
  SELECT *,
         CASE WHEN coalesce(u1, '') <> '' THEN u1 WHEN coalesce(u2, '') <> '' THEN u2 END AS u1f,
         CASE WHEN coalesce(u2, '') <> '' THEN u2 WHEN coalesce(u1, '') <> '' THEN u1 END AS u2f
  FROM v
),
x AS (
  SELECT *,
         CASE u1f WHEN 'Cr' THEN v1 WHEN 'L' THEN v1 / 100 END AS lo1,
         CASE u2f WHEN 'Cr' THEN v2 WHEN 'L' THEN v2 / 100 END AS hi2,
         (na = 1 AND a1 IS NOT NULL) OR (na = 2 AND a1 IS NOT NULL AND a2 IS NOT NULL) AS a_ok
  FROM w
),
typed AS (
  SELECT project, config,
         CASE WHEN config = 'Land' AND (building_type IS NULL OR trim(building_type) = '') THEN 'Land' ELSE building_type END AS building_type,
         CASE WHEN a_ok THEN a1 END AS area_low,
         CASE WHEN a_ok THEN (CASE WHEN na = 1 THEN a1 ELSE a2 END) END AS area_high,
         CASE WHEN (np = 1 AND lo1 IS NOT NULL) OR (np = 2 AND lo1 IS NOT NULL AND hi2 IS NOT NULL) THEN lo1 END AS price_low,
         CASE WHEN np = 1 AND lo1 IS NOT NULL THEN lo1 WHEN np = 2 AND lo1 IS NOT NULL AND hi2 IS NOT NULL THEN hi2 END AS price_high
  FROM x
)
SELECT * FROM typed
