WITH @listings_cte,
counts AS (SELECT society, count(*) AS rows FROM listings WHERE society IS NOT NULL AND society <> 'independent' GROUP BY society),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY rows DESC, society) AS INTEGER) AS rank, society, rows,
         rows::DOUBLE / sum(rows) OVER () AS share
  FROM counts
)
SELECT rank, society, rows, share, sum(share) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM ranked WHERE rank <= 75
