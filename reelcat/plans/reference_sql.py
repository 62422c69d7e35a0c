"""Reference SQL for the questions whose answer SQL can state exactly.

Each ``.sql`` file in ``sql/`` computes one answer in DuckDB's dialect over views named
``title_feed`` and ``feed_updates``; the tests compare the Spark jobs against them.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return (SQL_FOLDER / f"{name}.sql").read_text()
