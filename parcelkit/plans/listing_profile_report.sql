WITH @listings_cte,
text_cells AS (
  UNPIVOT (SELECT property_id, property_type, society, sector, areaWithType, balcony, additionalRoom, facing,
                  agePossession, nearbyLocations, furnishDetails, features FROM listings)
  ON COLUMNS(*) INTO NAME column_name VALUE v
),
number_cells AS (
  SELECT column_name, v, avg(v) OVER (PARTITION BY column_name) AS mu FROM (
    UNPIVOT (SELECT price::DOUBLE AS price, price_per_sqft::DOUBLE AS price_per_sqft, area::DOUBLE AS area,
                    bedRoom::DOUBLE AS bedRoom, bathroom::DOUBLE AS bathroom, floorNum::DOUBLE AS floorNum,
                    epoch_us(scraped_at) / 1e6 AS scraped_at FROM listings)
    ON COLUMNS(*) INTO NAME column_name VALUE v)
),
total AS (SELECT count(*) AS rows FROM listings),
text_top AS (
  SELECT column_name, v AS top, count(*) AS top_count, count(*) OVER (PARTITION BY column_name) AS distinct_values
  FROM text_cells GROUP BY column_name, v
  QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, v) = 1
),
number_top AS (
  SELECT column_name, max(n) AS top_count, count(*) AS distinct_values
  FROM (SELECT column_name, v, count(*) AS n FROM number_cells GROUP BY column_name, v) GROUP BY column_name
),
texts AS (
  SELECT column_name, count(*) AS filled, min(length(v)) AS min_length, avg(length(v)) AS mean_length, max(length(v)) AS max_length
  FROM text_cells GROUP BY column_name
),
numbers AS (
  SELECT column_name, count(*)::DOUBLE AS filled, avg(v) AS mean, CASE WHEN count(*) > 1 THEN stddev_samp(v) END AS std,
         min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max,
         count(*) FILTER (v = 0) AS zeros,
         avg(pow(v - mu, 2)) AS m2, avg(pow(v - mu, 3)) AS m3, avg(pow(v - mu, 4)) AS m4
  FROM number_cells GROUP BY column_name
),
shapes AS (
  SELECT *,
         CASE WHEN filled >= 3 AND m2 > 0 THEN m3 / pow(m2, 1.5) * sqrt(filled * (filled - 1)) / (filled - 2) END AS skewness,
         CASE WHEN filled >= 4 AND m2 > 0
              THEN ((filled + 1) * (m4 / (m2 * m2) - 3) + 6) * (filled - 1) / ((filled - 2) * (filled - 3)) END AS kurtosis
  FROM numbers
),
common AS (
  SELECT column_name, rows, filled, distinct_values, top_count
  FROM (SELECT column_name, filled, distinct_values, top_count FROM texts JOIN text_top USING (column_name)
        UNION ALL
        SELECT column_name, filled, distinct_values, top_count FROM numbers JOIN number_top USING (column_name)), total
)
SELECT column_name, s.statistic, s.value::DOUBLE AS value, NULL::VARCHAR AS text FROM (
  SELECT column_name, unnest([
    {'statistic': 'rows', 'value': rows::DOUBLE}, {'statistic': 'nulls', 'value': rows - filled},
    {'statistic': 'null_share', 'value': (rows - filled) / rows}, {'statistic': 'distinct', 'value': distinct_values},
    {'statistic': 'top_count', 'value': top_count}, {'statistic': 'alert_constant', 'value': (distinct_values = 1)::INT},
    {'statistic': 'alert_unique', 'value': (distinct_values = filled)::INT},
    {'statistic': 'alert_missing', 'value': ((rows - filled) / rows > 0.01)::INT}]) AS s FROM common
  UNION ALL
  SELECT column_name, unnest([
    {'statistic': 'mean', 'value': mean}, {'statistic': 'std', 'value': std}, {'statistic': 'min', 'value': min},
    {'statistic': 'q1', 'value': q1}, {'statistic': 'median', 'value': median}, {'statistic': 'q3', 'value': q3},
    {'statistic': 'max', 'value': max}, {'statistic': 'zeros', 'value': zeros}, {'statistic': 'skewness', 'value': skewness},
    {'statistic': 'kurtosis', 'value': kurtosis},
    {'statistic': 'alert_skewed', 'value': coalesce(abs(skewness) > 20, false)::INT}]) FROM shapes WHERE column_name <> 'scraped_at'
  UNION ALL
  SELECT column_name, unnest([{'statistic': 'min', 'value': min}, {'statistic': 'max', 'value': max}])
  FROM shapes WHERE column_name = 'scraped_at'
  UNION ALL
  SELECT column_name, unnest([
    {'statistic': 'min_length', 'value': min_length::DOUBLE}, {'statistic': 'mean_length', 'value': mean_length},
    {'statistic': 'max_length', 'value': max_length},
    {'statistic': 'alert_high_cardinality', 'value': (distinct_values > 50)::INT}]) FROM texts JOIN text_top USING (column_name)
)
UNION ALL
SELECT column_name, 'top', NULL, top FROM text_top
