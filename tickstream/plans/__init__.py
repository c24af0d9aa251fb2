"""Named jobs. Each takes a session and the folder holding the input tables
(``<tables_dir>/<name>.parquet``) and returns its result as a DataFrame.

Jobs that keep state, checkpoints or written tables create a new folder for the run under
the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """SQL text stating what job ``name`` returns, over views named after the input tables."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
