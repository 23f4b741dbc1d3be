SELECT * FROM dim_company
