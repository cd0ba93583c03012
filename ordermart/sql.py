"""Reference SQL kept beside the code it describes.

Each ``<name>.sql`` file in the package states, in plain SQL over the raw
tables, what the query of the same name returns.  The tests run it on DuckDB
and compare it with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def reference_sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def reference_sql(name: str) -> str:
    return reference_sql_files()[name].read_text()
