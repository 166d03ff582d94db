"""Jobs: each binds operators to the system's tables in a folder and returns a DataFrame.

Every job is a function ``(spark, tables_dir) -> DataFrame``. Where SQL can state the result,
the module carries that SQL as a constant named after what it computes; tests run it in DuckDB
over the same Parquet tables and compare.
"""
