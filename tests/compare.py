"""Compare a Spark job's result with DuckDB running SQL that states its result over the same tables."""

from __future__ import annotations

import decimal
import math
from pathlib import Path

import duckdb

TABLES = ("order_lines", "order_line_updates", "note_feed_files")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(r) for r in df.collect()]


def diff(spark_df, folder: str, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets (column names and values); else a short report."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} duckdb {d_cols}"
    a, b = normalize(s_rows), normalize(d_rows)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    return (f"rows differ: spark {len(a)} duckdb {len(b)}; only spark {sorted(sa - sb, key=repr)[:limit]}; "
            f"only duckdb {sorted(sb - sa, key=repr)[:limit]}")
