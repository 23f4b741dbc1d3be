"""A campus-recruitment warehouse on Spark, from landed CSV files to a star schema and data marts."""
