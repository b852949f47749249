"""Predefined jobs for the company bankruptcy and house price datasets.

Every query takes ``(spark, data_dir)``, where ``data_dir`` contains one Parquet file or directory per table, and
returns a DataFrame. Queries that write reports also accept an ``output`` directory, which defaults to the session's
shared directory. The ``*_sql`` modules provide equivalent DuckDB SQL that the tests use as a reference.
"""
