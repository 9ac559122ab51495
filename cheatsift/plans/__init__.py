"""Built-in queries over a directory of Parquet tables. Each takes ``(spark, data_dir)``.

``data_dir`` is a path, or a ``DataFolder`` if the log has a non-default year, login op or logout
op. Queries that write output also take an ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``_sql`` module with DuckDB reference
queries, which are not designed to scale. The tests compare the results of the two.
"""
