WITH @listings_cte
SELECT * FROM flats_clean
