"""Whole jobs. Each public function takes ``(spark, data_dir)`` plus keyword
parameters with the study's defaults, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame.

Next to the job modules, ``<query>.sql`` files state in plain SQL what some
jobs return, over the same tables registered as views under their names. They
serve as independent checks of the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The SQL statement of what query ``name`` returns, or None."""
    path = resources.files(__name__).joinpath(f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
