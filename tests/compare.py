"""Result comparison helpers: Spark rows against DuckDB rows, as multisets or in order."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["order_lines", "payment_lines", "traffic_lines", "text_lines", "message_files",
          "products", "product_feed_lines"]


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "" if math.isnan(v) else f"{round(v, 4):.4f}"))
        else:
            out.append((2, str(v)))
    return out


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return _norm(a) == _norm(b)


def assert_rows_equal(got: list[tuple], want: list[tuple], ordered: bool = False) -> None:
    """Assert two row lists are equal as multisets (or lists when ``ordered``), with doubles
    compared to a relative tolerance of 1e-9."""
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: width {len(g)} != {len(w)}"
        for j, (a, b) in enumerate(zip(g, w)):
            assert _same(a, b), f"row {i} col {j}: {a!r} != {b!r}\n got {g}\nwant {w}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
