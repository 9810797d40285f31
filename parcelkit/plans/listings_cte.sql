-- Cleaned flats and houses and their union, as DuckDB common table expressions.
-- Shared prefix of the reference SQL of every job that reads the listings table.
-- Among rows tied at the latest scrape, the largest price, rate, society and sector win, then the other columns in order.
flat_kept AS (
  SELECT * FROM flat_ads
  WHERE property_id <> 'property_id'
    AND price IS DISTINCT FROM 'Price on Request'
    AND (price IS NULL OR regexp_full_match(price, '[0-9]+(\.[0-9]+)? (Lac|Crore)'))
    AND bedRoom IS NOT NULL
),
house_kept AS (
  SELECT * FROM house_ads
  WHERE property_id <> 'property_id'
    AND price IS DISTINCT FROM 'Price on Request'
    AND (price IS NULL OR regexp_full_match(price, '[0-9]+(\.[0-9]+)? (Lac|Crore)'))
    AND bedRoom IS NOT NULL
),
flat_typed AS (
  SELECT
    property_id,
    'flat' AS property_type,
    lower(trim(regexp_replace(replace(replace(regexp_replace(society, '[0-9]+(\.[0-9]+)? ?★', '', 'g'), chr(8203), ''), chr(160), ' '), '\s+', ' ', 'g'))) AS society,
    CASE WHEN contains(property_name, ' in ') THEN lower(string_split(property_name, ' in ')[-1]) END AS sector,
    round_even(CASE regexp_extract(price, '^([0-9]+(\.[0-9]+)?) (Lac|Crore)$', 3)
      WHEN 'Lac' THEN CAST(regexp_extract(price, '^([0-9]+(\.[0-9]+)?) (Lac|Crore)$', 1) AS DOUBLE) / 100
      WHEN 'Crore' THEN CAST(regexp_extract(price, '^([0-9]+(\.[0-9]+)?) (Lac|Crore)$', 1) AS DOUBLE) END, 4) AS price,
    TRY_CAST(regexp_replace(split_part(area, '/', 1), '[₹,\s\x{00a0}]', '', 'g') AS DOUBLE) AS price_per_sqft,
    areaWithType,
    TRY_CAST(regexp_extract(bedRoom, '^\s*([0-9]+)', 1) AS INTEGER) AS bedRoom,
    TRY_CAST(regexp_extract(bathroom, '^\s*([0-9]+)', 1) AS INTEGER) AS bathroom,
    CASE WHEN balcony IS NULL THEN NULL WHEN split_part(balcony, ' ', 1) = 'No' THEN '0' ELSE split_part(balcony, ' ', 1) END AS balcony,
    coalesce(lower(additionalRoom), 'not available') AS additionalRoom,
    CASE WHEN floorNum IS NULL THEN NULL
         WHEN split_part(floorNum, ' ', 1) IN ('Ground', 'Lower') THEN 0
         WHEN split_part(floorNum, ' ', 1) = 'Basement' THEN -1
         ELSE TRY_CAST(regexp_extract(split_part(floorNum, ' ', 1), '([0-9]+)', 1) AS INTEGER) END AS floorNum,
    coalesce(facing, 'NA') AS facing,
    agePossession, nearbyLocations, furnishDetails, features, scraped_at
  FROM flat_kept
),
house_typed AS (
  SELECT
    property_id,
    'house' AS property_type,
    coalesce(lower(trim(regexp_replace(replace(replace(regexp_replace(society, '[0-9]+(\.[0-9]+)? ?★', '', 'g'), chr(8203), ''), chr(160), ' '), '\s+', ' ', 'g'))), 'independent') AS society,
    CASE WHEN contains(property_name, ' in ') THEN
      CASE WHEN ends_with(lower(string_split(property_name, ' in ')[-1]), ' navgarh')
           THEN left(lower(string_split(property_name, ' in ')[-1]), length(lower(string_split(property_name, ' in ')[-1])) - 8)
           ELSE lower(string_split(property_name, ' in ')[-1]) END END AS sector,
    round_even(CASE regexp_extract(price, '^([0-9]+(\.[0-9]+)?) (Lac|Crore)$', 3)
      WHEN 'Lac' THEN CAST(regexp_extract(price, '^([0-9]+(\.[0-9]+)?) (Lac|Crore)$', 1) AS DOUBLE) / 100
      WHEN 'Crore' THEN CAST(regexp_extract(price, '^([0-9]+(\.[0-9]+)?) (Lac|Crore)$', 1) AS DOUBLE) END, 2) AS price,
    TRY_CAST(regexp_replace(split_part(rate, '/', 1), '[₹,\s\x{00a0}]', '', 'g') AS DOUBLE) AS price_per_sqft,
    areaWithType,
    TRY_CAST(regexp_extract(bedRoom, '^\s*([0-9]+)', 1) AS INTEGER) AS bedRoom,
    TRY_CAST(regexp_extract(bathroom, '^\s*([0-9]+)', 1) AS INTEGER) AS bathroom,
    CASE WHEN balcony IS NULL THEN NULL WHEN split_part(balcony, ' ', 1) = 'No' THEN '0' ELSE split_part(balcony, ' ', 1) END AS balcony,
    coalesce(lower(additionalRoom), 'not available') AS additionalRoom,
    TRY_CAST(regexp_extract(noOfFloor, '^\s*([0-9]+)', 1) AS INTEGER) AS floorNum,
    coalesce(facing, 'NA') AS facing,
    agePossession, nearbyLocations, furnishDetails, features, scraped_at
  FROM house_kept
),
flats_clean AS (
  SELECT property_id, property_type, society, sector, price, price_per_sqft,
         CASE WHEN price_per_sqft IS NULL OR price_per_sqft = 0 THEN NULL ELSE round_even(price * 1e7 / price_per_sqft, 0) END AS area,
         areaWithType, bedRoom, bathroom, balcony, additionalRoom, floorNum, facing,
         agePossession, nearbyLocations, furnishDetails, features, scraped_at
  FROM flat_typed
  QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY scraped_at DESC NULLS LAST, price DESC NULLS LAST, price_per_sqft DESC NULLS LAST, society DESC NULLS LAST, sector DESC NULLS LAST, area DESC NULLS LAST, areaWithType DESC NULLS LAST, bedRoom DESC NULLS LAST, bathroom DESC NULLS LAST, balcony DESC NULLS LAST, additionalRoom DESC NULLS LAST, floorNum DESC NULLS LAST, facing DESC NULLS LAST, agePossession DESC NULLS LAST, nearbyLocations DESC NULLS LAST, furnishDetails DESC NULLS LAST, features DESC NULLS LAST) = 1
),
houses_clean AS (
  SELECT property_id, property_type, society, sector, price, price_per_sqft,
         CASE WHEN price_per_sqft IS NULL OR price_per_sqft = 0 THEN NULL ELSE round_even(price * 1e7 / price_per_sqft, 0) END AS area,
         areaWithType, bedRoom, bathroom, balcony, additionalRoom, floorNum, facing,
         agePossession, nearbyLocations, furnishDetails, features, scraped_at
  FROM house_typed
  QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY scraped_at DESC NULLS LAST, price DESC NULLS LAST, price_per_sqft DESC NULLS LAST, society DESC NULLS LAST, sector DESC NULLS LAST, area DESC NULLS LAST, areaWithType DESC NULLS LAST, bedRoom DESC NULLS LAST, bathroom DESC NULLS LAST, balcony DESC NULLS LAST, additionalRoom DESC NULLS LAST, floorNum DESC NULLS LAST, facing DESC NULLS LAST, agePossession DESC NULLS LAST, nearbyLocations DESC NULLS LAST, furnishDetails DESC NULLS LAST, features DESC NULLS LAST) = 1
),
listings AS (
  SELECT * FROM flats_clean
  UNION ALL
  SELECT * FROM houses_clean
)
