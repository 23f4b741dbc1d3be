SELECT * FROM fact_placement
