"""Predefined queries and jobs over a directory of tables, each a function of ``(spark, data_dir)``.

The tables are described in :mod:`fadeout.sources.tables`. Queries that write output use a new
directory under ``spark.checkpoint.dir`` and return the data read back from it. Each module has a
companion ``<module>_sql`` with equivalent DuckDB SQL, which the tests use as a reference.
"""
