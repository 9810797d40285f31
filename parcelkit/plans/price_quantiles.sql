WITH @listings_cte,
q AS (SELECT quantile_cont(price, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]) AS v FROM listings WHERE price IS NOT NULL)
SELECT unnest([0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]::DOUBLE[]) AS p, unnest(v) AS value FROM q
