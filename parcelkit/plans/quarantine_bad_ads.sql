WITH tagged AS (
  SELECT 'flat' AS source, property_id, CASE WHEN property_id = 'property_id' THEN 'header'
            WHEN price = 'Price on Request' THEN 'price_on_request'
            WHEN price IS NOT NULL AND NOT regexp_full_match(price, '[0-9]+(\.[0-9]+)? (Lac|Crore)') THEN 'bad_price'
            WHEN bedRoom IS NULL THEN 'no_bedrooms' END AS reason, price, scraped_at FROM flat_ads
  UNION ALL
  SELECT 'house' AS source, property_id, CASE WHEN property_id = 'property_id' THEN 'header'
            WHEN price = 'Price on Request' THEN 'price_on_request'
            WHEN price IS NOT NULL AND NOT regexp_full_match(price, '[0-9]+(\.[0-9]+)? (Lac|Crore)') THEN 'bad_price'
            WHEN bedRoom IS NULL THEN 'no_bedrooms' END AS reason, price, scraped_at FROM house_ads
)
SELECT source, property_id, reason, price, scraped_at FROM tagged WHERE reason IS NOT NULL
