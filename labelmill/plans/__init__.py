"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, sf_dir)``.

``sf_dir`` contains the tables defined in ``labelmill.sources.tables``. Queries that write output use
a new directory under ``spark.checkpoint.dir``. Each module has a companion ``<module>_sql`` with
equivalent DuckDB queries where SQL can express them, and the tests compare the results.
"""
