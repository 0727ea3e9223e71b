"""Reference SQL of the jobs, kept beside them as ``.sql`` files.

Each file states in plain SQL (DuckDB dialect, over views named after the
tables) what one job returns; the tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` beside this module."""
    return (HERE / f"{name}.sql").read_text()
