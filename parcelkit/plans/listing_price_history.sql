WITH @listings_cte,
scrapes AS (
  SELECT property_id, property_type, scraped_at, min(price) AS price
  FROM (SELECT property_id, property_type, scraped_at, price FROM flat_typed
        UNION ALL
        SELECT property_id, property_type, scraped_at, price FROM house_typed)
  WHERE price IS NOT NULL AND scraped_at IS NOT NULL
  GROUP BY ALL
),
marked AS (
  SELECT *, lag(price) OVER (PARTITION BY property_id, property_type ORDER BY scraped_at) AS earlier FROM scrapes
)
SELECT property_id, property_type,
       CAST(row_number() OVER w AS INTEGER) AS version,
       price,
       scraped_at AS valid_from,
       lead(scraped_at) OVER w AS valid_to,
       CASE WHEN earlier <> 0 THEN price / earlier - 1 END AS change
FROM marked
WHERE earlier IS NULL OR earlier <> price
WINDOW w AS (PARTITION BY property_id, property_type ORDER BY scraped_at)
