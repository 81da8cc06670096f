"""Built-in queries over a data directory containing the tables in ``schemas.TABLES``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write to a
new output directory under ``spark.checkpoint.dir``, then read back and return the output.

Queries expressible in SQL have a matching ``<NAME>_SQL`` constant: a DuckDB reference
implementation over views named after the tables. The SQL works row by row with windows and
recursion, unlike the Spark code, and the tests check that both produce the same result.
"""
