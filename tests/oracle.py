"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

TABLES = [
    "employment",
    "assignment",
    "person",
    "supervisor",
    "org_level",
    "expense_target",
    "driver_target",
    "landed_pages",
    "vendor_feed",
    "invoice_feed",
    "outcomes",
    "metric_points",
    "documents",
]


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return str(Path(root) / name)


def duckdb_rows(sql: str, base: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(base) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(spark_df, sql: str, base: str) -> None:
    got = normalized(spark_df.collect())
    want = normalized(duckdb_rows(sql, base))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
