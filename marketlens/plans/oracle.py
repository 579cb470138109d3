"""Reference SQL for the reports, written independently for DuckDB.

Each ``sql/<query>.sql`` file states one query's result over the raw tables
(registered as views under their own names), reading them through the
cleaning expressions of ``sql/cleaned_tables.sql``.  Tests run these SQL
texts with DuckDB and compare the rows with the Spark plans.
"""

from __future__ import annotations

from importlib import resources

SQL_DIR = resources.files("marketlens.plans") / "sql"


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def compose(body: str) -> str:
    """Put the cleaned-table definitions in front of a query body."""
    cleaned = _read("cleaned_tables").strip()
    body = body.strip()
    if body[:5].upper() == "WITH ":
        return f"WITH {cleaned},\n{body[5:]}"
    return f"WITH {cleaned}\n{body}"


def oracle_queries() -> dict[str, str]:
    """Query name to complete DuckDB SQL, for every query with reference SQL."""
    names = sorted(p.name[:-4] for p in SQL_DIR.iterdir() if p.name.endswith(".sql") and p.name != "cleaned_tables.sql")
    return {n: compose(_read(n)) for n in names}
