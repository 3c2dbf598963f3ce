"""Reference SQL for the reports, one ``sql/<report>.sql`` file each.

The files state in plain SQL what each report returns, computing every
rounded value with exact integer arithmetic.  They are used to test the Spark
jobs against an independent engine (DuckDB, with the input tables registered
as views under their own names); the jobs themselves never run them.
"""

from __future__ import annotations

import os

SQL_FOLDER = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_FOLDER, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_FOLDER) if f.endswith(".sql"))
