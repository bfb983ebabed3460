"""End-to-end jobs of ``(spark, data_dir)``.

Some jobs have reference SQL beside them: a ``<job>.sql`` file in this folder
that states the same answer in DuckDB SQL over the input tables registered as
views under their names.  Tests compare each job with its reference SQL.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL stored beside the jobs as ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of every job that has reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
