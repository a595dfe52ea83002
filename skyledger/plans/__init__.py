"""Named queries. Each takes ``(spark, sf_dir)``, where ``sf_dir`` is a directory of input tables.

Input tables are read-only. A query that writes data does so in a new scratch warehouse and returns the
result read back from it.

Each query module has a companion ``*_sql`` module with equivalent DuckDB SQL; the tests compare their results.
"""
