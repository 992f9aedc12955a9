"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/**/*.parquet', union_by_name = true)"
                    if os.path.isdir(path) else
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, list | tuple):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, float | decimal.Decimal):
        f = float(v)
        return None if math.isnan(f) else round(f, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.UTC).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    return v


def rows_of(df, columns: list[str], digits: int = 6) -> Counter:
    return Counter(tuple(_norm(r[c], digits) for c in columns) for r in df.select(*columns).collect())


def assert_same(df, folder: str, sql: str, digits: int = 6) -> None:
    """The Spark DataFrame and the SQL give the same multiset of rows (columns by name)."""
    cols, rows = duck(folder, sql)
    expected = Counter(tuple(_norm(v, digits) for v in r) for r in rows)
    got = rows_of(df, cols, digits)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
