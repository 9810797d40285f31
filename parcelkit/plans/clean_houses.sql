WITH @listings_cte
SELECT * FROM houses_clean
