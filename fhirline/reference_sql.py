"""Reference SQL of the reports: a DuckDB statement per query, kept beside the query's module.

Each `<query>.sql` file states, over the flow's tables registered as views under their names,
what the query returns. Tests run both and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """{query name: SQL text} for every query with a reference statement."""
    return {p.stem: p.read_text() for p in sorted(_PACKAGE.glob("*/*.sql"))}
