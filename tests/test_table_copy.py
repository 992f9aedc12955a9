"""Copying source tables: selectors, key ranges, types, completeness and isolated failures."""

from __future__ import annotations

import json
from decimal import Decimal, InvalidOperation

import pytest

from tests.oracle import assert_same
from tidemark.operators import table_copy
from tidemark.plans import snapshot_plans, snapshot_plans_sql
from tidemark.sources.lake import read_table


def text_of(value: object) -> str | None:
    """A value as text, alike for a JSON record and its typed copy."""
    if value is None:
        return None
    try:
        return f"{Decimal(str(value)).normalize():f}"
    except InvalidOperation:
        return str(value)


def test_ranges_follow_skewed_keys_and_cover_all(spark):
    keys = [*range(3000), *(2**60 + i * 10**12 for i in range(1000)), -5]
    rows = spark.createDataFrame([("s", "t", json.dumps({"id": k})) for k in keys], "table_schema string, table_name string, record string")
    columns = spark.createDataFrame([("s", "t", "id", 1, "bigint", "bigint")], "table_schema string, table_name string, column_name string, ordinal_position int, data_type string, column_type string")
    source = table_copy.RecordSource(rows, columns)
    table = spark.createDataFrame([("s", "t", "id")], "table_schema string, table_name string, split_column string").first()
    ranges = table_copy.ranges_between(source.boundaries(table, 8))
    held = [sum((r.lower is None or r.lower <= k) and (r.upper is None or k < r.upper) for k in keys) for r in ranges]
    assert sum(held) == len(keys) and max(held) < len(keys) / 4
    assert sorted(r["id"] for part in (ranges[:3], ranges[3:]) for r in source.read(table, part).collect()) == sorted(keys)


class FailingSource:
    """A source made up for the test: one of its tables breaks half way."""

    def __init__(self, spark):
        self.spark, self.reads = spark, 0

    def boundaries(self, table, ranges):
        return [10, 20]

    def read(self, table, ranges):
        self.reads += 1
        if table["table_name"] == "broken" and self.reads > 1:
            raise OSError("connection lost")
        return self.spark.range(ranges[0].lower or 0, ranges[-1].upper or 30)


def test_a_selector_that_takes_nothing_is_an_error(spark, sf001):
    with pytest.raises(ValueError, match="takes no table"):
        snapshot_plans.snapshot_load(spark, sf001, selector="no such module")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_selectors_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(snapshot_plans.load_selector_preview(spark, folder), folder, snapshot_plans_sql.LOAD_SELECTOR_PREVIEW)
