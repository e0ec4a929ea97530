"""Named queries and jobs that run on a snapshot of the tables.

Every plan takes a Spark session, the tables (a directory of `<name>.parquet`, or a `Warehouse`)
and options, and returns a DataFrame. Plans never modify their inputs: any data they persist is
written to a new directory under `spark.checkpoint.dir`. Plans that publish a queue or an export
also take a persistent `store` directory, where each run overwrites the previous run's table.

Each module has a `_sql` counterpart with a plain DuckDB SQL reference implementation for the
default options. The tests verify that both produce the same results.
"""
