"""Snapshot planning jobs against their reference SQL, plus planner edge cases."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tidemark.operators import snapshot
from tidemark.plans import snapshot_plans
from tidemark.plans import snapshot_plans_sql as sql

CASES = [
    (snapshot_plans.snapshot_table_stats, sql.SNAPSHOT_TABLE_STATS),
    (snapshot_plans.split_column_suggest, sql.SPLIT_COLUMN_SUGGEST),
    (snapshot_plans.snapshot_load_plan, sql.SNAPSHOT_LOAD_PLAN),
    (snapshot_plans.snapshot_manifest, sql.SNAPSHOT_MANIFEST),
    (snapshot_plans.source_size_by_schema, sql.SOURCE_SIZE_BY_SCHEMA),
    (snapshot_plans.chunk_key_ranges, sql.CHUNK_KEY_RANGES),
    (snapshot_plans.source_key_bounds, sql.SOURCE_KEY_BOUNDS),
    (snapshot_plans.table_audit, sql.TABLE_AUDIT),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, query):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, query)


def test_strategy_boundaries(spark):
    tables = spark.createDataFrame(
        [
            ("s", "small", "BASE TABLE", None, 499 * 1048576, 0),
            ("s", "edge", "BASE TABLE", None, 500 * 1048576, 0),
            ("s", "mid", "BASE TABLE", None, 3400 * 1048576, 0),
            ("s", "big", "BASE TABLE", None, 102400 * 1048576, 0),
            ("s", "huge", "BASE TABLE", None, 153601 * 1048576, 0),
            ("s", "nosize", "BASE TABLE", None, None, None),
            ("s", "rowsonly", "BASE TABLE", 10, None, 5),
            ("s", "nokey", "BASE TABLE", None, 900000 * 1048576, 0),
            ("s", "v", "VIEW", None, None, None),
        ],
        "table_schema string, table_name string, table_type string, table_rows bigint, data_length bigint, index_length bigint",
    )
    cols = spark.createDataFrame(
        [("s", t, "id", 1, "BIGINT", "bigint", "NO", "PRI") for t in ["small", "edge", "mid", "big", "huge", "nosize", "rowsonly"]]
        + [("s", "nokey", "note", 1, "text", "text", "YES", "")],
        "table_schema string, table_name string, column_name string, ordinal_position int, data_type string, "
        "column_type string, is_nullable string, column_key string",
    )
    got = {r["table_name"]: (r["strategy"], r["partitions"], r["chunks"], r["size_mb"]) for r in snapshot.load_plan(tables, cols).collect()}
    assert got["small"][:3] == ("DIRECT", 1, 1)
    assert got["edge"][:3] == ("PARTITIONED", 16, 1)
    assert got["mid"][:3] == ("PARTITIONED", 32, 1)  # floor(3400 / 200) = 17, rounded up to 32
    assert got["big"][:3] == ("ROW_CHUNKED", 256, 2)
    assert got["huge"][:3] == ("ROW_CHUNKED", 256, 4)
    assert got["nosize"][:3] == ("PARTITIONED", 16, 1)
    assert got["rowsonly"] == ("DIRECT", 1, 1, 0.1)
    assert got["nokey"][:3] == ("DIRECT", 1, 1)
    assert "v" not in got


def test_chunk_bounds_cover_range_once():
    for lo, hi, n in [(1, 10, 3), (5, 5, 3), (0, 1, 3), (-7, 100, 4)]:
        ranges = snapshot.chunk_bounds(lo, hi, n)
        covered = [k for _, a, z in ranges for k in range(a, z + 1)]
        assert covered == list(range(lo, hi + 1))


def test_chunks_of_a_very_wide_key_range_hold_every_row(spark):
    from tidemark.operators import snapshot

    keys = [0, 1, 2**59 - 1, 2**59, 2**60 - 1, 2**60]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    rows = snapshot.chunk_ranges(df, "k", 2).orderBy("chunk").collect()
    assert sum(r["rows"] for r in rows) == len(keys)
    for r in rows:
        assert r["rows"] == sum(r["lower"] <= k <= r["upper"] for k in keys)
