"""Entry points for every job and report: `query(spark, data_dir)` runs on the input tables and returns the result.

Queries that write use a new warehouse under spark.checkpoint.dir; the input directory is never modified.
Skew join options are set on the session unless it already has values for them.
"""
