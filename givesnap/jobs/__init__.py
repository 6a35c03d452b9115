"""Entry points: each takes (spark, data_dir) and returns the query's DataFrame.

data_dir is a folder holding one Parquet file or folder per extract, named
after the table. Queries that have an independent reference in SQL ship it
as a .sql file beside this package's modules, named after the query; the SQL
runs on DuckDB over the same extracts registered as views under their names.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of a query, for tests against DuckDB."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
