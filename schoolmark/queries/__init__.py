"""Query entry points, each called as `query(spark, folder)`, where `folder` contains the raw inputs as Parquet.

Star schema queries also accept a warehouse folder, in which case they read its stored tables. All queries accept
custom `rules` as a third argument. Queries that write tables or exports use a new warehouse
under the session's checkpoint directory; to choose the output location, use `schoolmark.jobs` directly.

Most queries have an adjacent .sql file of the same name containing a DuckDB reference implementation, written
independently of the Spark code. The tests check each query's result against its reference.
"""
