"""Jobs and reports, with one package per domain.

Each package's modules implement the logic against DataFrames and caller-supplied paths. Its ``queries``
module runs that logic on a directory of Parquet tables and defines the expected results in DuckDB SQL.
"""
