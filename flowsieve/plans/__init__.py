"""Predefined analyses over a folder of tables. Each takes `(spark, folder)`, returns a DataFrame.

Plans only connect tables to the library's operators and jobs. Plans that write files use a new
folder under `spark.checkpoint.dir` unless an `output` folder is given. The `*_sql` modules
provide DuckDB reference queries that the tests use to verify exact results.
"""
