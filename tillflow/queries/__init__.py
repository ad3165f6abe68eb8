"""Built-in queries that expose every job and report as a function of `(spark, data_dir)`.

`data_dir` contains the exported source deliveries (see `tillflow.sources.deliveries`). Jobs write their
tables to a new scratch location on each call, and monetary values are returned as doubles. `sql/` contains
equivalent DuckDB queries for validating the results independently.
"""
