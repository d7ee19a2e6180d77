"""DuckDB SQL that states the result of a query, kept beside the jobs as ``<query>.sql``.

Each file reads the input tables under their own names (as views) and computes
what the query of the same name returns; the test suite compares the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def result_sql(query: str) -> str:
    return (_HERE / f"{query}.sql").read_text()


def result_sql_by_query() -> dict[str, str]:
    return {path.stem: path.read_text() for path in sorted(_HERE.glob("*.sql"))}
