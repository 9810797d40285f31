WITH @listings_cte
SELECT * FROM listings
