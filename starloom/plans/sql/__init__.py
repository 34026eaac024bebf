"""DuckDB SQL stating what each job returns.

``star_ctes.sql`` rebuilds the valid lines and the star from the raw
``order_lines`` view; each ``<report>.sql`` is a SELECT over those CTEs. The
tests run them in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


CTE_FILES = ("star_ctes", "incremental_ctes")


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in CTE_FILES)


def with_star(name: str) -> str:
    """The query's SELECT preceded by the CTEs it needs (always the star's)."""
    body = sql_text(name)
    ctes = ["star_ctes"]
    first = body.splitlines()[0] if body else ""
    if first.startswith("-- needs:"):
        ctes += [c.strip() for c in first.split(":", 1)[1].split(",")]
    text = ",\n".join(sql_text(c).strip().rstrip(",") for c in ctes)
    return "WITH " + text + "\n" + body
