"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ("watchlist", "profiles", "posts", "likes", "follows", "dump_lines", "bot_reviews", "sweep_posts", "sweep_likes",
          "follower_lists", "deletions")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("o", v)


def _key(row):
    return tuple((v is None, repr(v[1]) if v is not None else "") for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "f" or b[0] == "f":
        x, y = float(a[1]), float(b[1])
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    return a[1] == b[1]


def assert_same_rows(spark_df, root: str, sql: str, ordered: bool = False, limit_report: int = 5) -> None:
    cols, expected = duckdb_rows(root, sql)
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = [tuple(None if v is None else _norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(None if v is None else _norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs sql {len(exp)}"
    if not ordered:
        got.sort(key=_key)
        exp.sort(key=_key)
    bad = [(g, e) for g, e in zip(got, exp) if not all(_same(x, y) for x, y in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:limit_report]}"
