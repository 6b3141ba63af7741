"""Reference SQL for the analyses, one ``<query>.sql`` file per query.

Each file states in plain SQL (DuckDB dialect) what its query returns, over
the eight tables registered as views under their own names.  The test suite
runs each file and compares the answer with the Spark query's.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this folder."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
