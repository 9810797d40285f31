WITH @listings_cte,
scrapes AS (
  SELECT property_type, property_id, sector, bedRoom, price, price_per_sqft, scraped_at FROM flat_typed
  UNION ALL
  SELECT property_type, property_id, sector, bedRoom, price, price_per_sqft, scraped_at FROM house_typed
),
known AS (
  SELECT r.request_id, r.built_up_area, r.sector AS wanted_sector, r.bedRoom AS wanted_rooms, s.*,
         round_even(s.price * 1e7 / nullif(s.price_per_sqft, 0), 0) AS area
  FROM valuation_requests r JOIN scrapes s ON s.property_type = r.property_type AND s.scraped_at <= r.requested_at
  WHERE r.built_up_area IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.request_id, s.property_id
                             ORDER BY s.scraped_at DESC, s.price DESC NULLS LAST, s.price_per_sqft DESC NULLS LAST,
                                      s.sector DESC NULLS LAST, s.bedRoom DESC NULLS LAST) = 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id
                               ORDER BY abs(area - built_up_area), scraped_at DESC, property_id) AS rank
  FROM known
  WHERE sector = wanted_sector AND bedRoom = wanted_rooms AND price IS NOT NULL AND area IS NOT NULL
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, property_id, price, price_per_sqft, area, scraped_at,
       median(price_per_sqft) OVER (PARTITION BY request_id) * built_up_area / 1e7 AS estimated_price
FROM ranked WHERE rank <= 10
