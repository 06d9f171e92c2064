"""Reference SQL (DuckDB dialect) stating what report queries return.

Each ``<query>.sql`` file reads the raw tables as views named after them
(``order_lines``, ``trips``, ...). Tests run it next to the Spark job and
compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """All reference statements, keyed by the query they state."""
    folder = resources.files(__name__)
    return {f.name[:-4]: f.read_text() for f in folder.iterdir() if f.name.endswith(".sql")}
