"""DuckDB reference SQL for the queries, used to test the Spark operators.

Each ``sql/{query}.sql`` file states what one query returns over tables
registered as views ``quiz_sheets`` and ``survey_sheets``; the placeholder
``{responses}`` stands for the typed-response CTEs of ``sql/responses.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
RESPONSES_CTE = "responses"


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def query_sql(name: str) -> str:
    """Complete DuckDB SQL of one query."""
    body = _read(name)
    if "{responses}" in body:
        cte = "\n".join(line for line in _read(RESPONSES_CTE).splitlines()
                        if not line.startswith("--"))
        body = body.replace("{responses}", cte)
    return body


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every query that has a reference statement."""
    return {p.stem: query_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))
            if p.stem != RESPONSES_CTE}
