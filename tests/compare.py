"""Order-insensitive comparison of Spark and DuckDB results with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["price_rows", "asset_records", "ranking_reports", "screen_requests"]


def duck_rows(data_dir, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if v is None:
        return ("null",)
    return ("v", v)


def _key(row):
    out = []
    for v in row:
        n = _norm(v)
        out.append((n[0], round(n[1], 6) if n[0] == "f" else n[1:]))
    return tuple(str(x) for x in out)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    na, nb = _norm(a), _norm(b)
    if na[0] == "f" and nb[0] == "f":
        return math.isclose(na[1], nb[1], rel_tol=rel, abs_tol=abs_)
    if na[0] == "l" and nb[0] == "l":
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if na[0] in ("f", "v") and nb[0] in ("f", "v") and isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return na == nb


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    def plain(v):
        if hasattr(v, "asDict"):
            return v.asDict(recursive=True)
        return v

    return df.columns, [tuple(plain(v) for v in r) for r in df.collect()]


def assert_same(got: tuple[list[str], list[tuple]], want: tuple[list[str], list[tuple]]) -> None:
    (columns, rows), (want_columns, want_rows) = got, want
    assert columns == want_columns, (columns, want_columns)
    assert len(rows) == len(want_rows), f"row counts differ: {len(rows)}, wanted {len(want_rows)}"
    for i, (a, b) in enumerate(zip(sorted(rows, key=_key), sorted(want_rows, key=_key))):
        for c, x, y in zip(columns, a, b):
            assert _close(x, y), f"row {i} column {c}: {x!r}, wanted {y!r}\n{a}\n{b}"


def assert_same_rows(spark_df, data_dir, sql: str) -> None:
    assert_same(spark_rows(spark_df), duck_rows(data_dir, sql))


def assert_same_frames(spark_df, want_df) -> None:
    assert_same(spark_rows(spark_df), spark_rows(want_df))


__all__ = ["assert_same", "assert_same_frames", "assert_same_rows", "duck_rows", "spark_rows", "pd"]
