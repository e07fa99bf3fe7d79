"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file reads the source tables as views named after them
and returns the query's columns; the test suite compares the Spark result
with it.
"""

from __future__ import annotations

from importlib import resources


def all_queries() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
