"""Reference SQL of the queries that a plain SQL statement can state exactly.

Each statement lives in a ``sql/`` folder beside the code that computes the query, named after
the query, and reads the input tables under their own names. The tests run these statements
with DuckDB over the same Parquet files and compare the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def statements() -> dict[str, str]:
    """Query name -> SQL text, for every ``sql/*.sql`` file in the package."""
    found = {}
    for path in sorted(_ROOT.glob("*/sql/*.sql")):
        found[path.stem] = path.read_text()
    return found
