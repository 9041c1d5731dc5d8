"""DuckDB SQL that states what a job returns, kept beside the jobs as a check.

Each ``sql/<job>.sql`` file reads the source tables under their own names
(``vehicle_positions``, ``outlet_products`` and so on) and returns the rows the
Spark job of the same name must return.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def expected_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
