"""Breaks in the chain of changes, replayed quarantine messages and new payload fields."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from tidemark.operators import chains, cdc, evolution
from tidemark.plans import cdc_jobs
from tidemark.sources.lake import read_table

LOG = "key string, value string, topic string, partition int, offset long, timestamp timestamp, batch_id long"
TOPIC = "lake.core.accounts"


def message(offset: int, op: str | None, before: object = None, after: object = None, key: str | None = None, topic: str = TOPIC, hours: int | None = None, batch: int = 1):
    """A made-up message, one hour after the one before it unless ``hours`` says otherwise."""
    at = dt.datetime(2026, 6, 1) + dt.timedelta(hours=offset if hours is None else hours)
    return key, json.dumps({"op": op, "before": before, "after": after}), topic, 0, offset, at, batch


def test_chain_breaks(spark):
    one, two = {"id": 1, "name": "a"}, {"id": 1, "name": "b"}
    rows = [
        message(0, "c", None, one), message(1, "u", one, two), message(2, "u", one, two),  # 2: b was there, not a
        message(30, "u", two, one), message(31, "d", one), message(32, "u", one, two),  # 30: another day; 32: after a delete
        message(60, "c", None, one), message(61, "r", two, two), message(61, "r", two, two, batch=9),  # 60: b was never deleted
        message(62, "u", {"id": 1, "updated": 1780000000999}, {"id": 1, "updated": "1780000000123"}),
        message(63, "u", {"id": 1, "updated": 1780000000}, {"id": 1}), message(64, "c", None, {"id": 2}), (None, None, TOPIC, 0, 65, dt.datetime(2026, 6, 5), 1),
    ]
    got = {r["offset"]: (r["previous_offset"], r["reason"], r["fields"]) for r in chains.chain_breaks(spark.createDataFrame(rows, LOG)).collect()}
    assert got == {2: (1, "lost_update", ["name"]), 32: (31, "lost_insert", []), 60: (32, "lost_delete", [])}


@pytest.mark.parametrize("which", ["smallest", "odd"])
def test_new_fields_leave_the_tables_as_they_are(spark, request, which):
    folder = request.getfixturevalue(which)
    widened, plain = cdc_jobs.target_schema_evolution(spark, folder), cdc_jobs.apply_routed_targets(spark, folder)
    assert sorted(map(str, widened.drop("new_fields").collect())) == sorted(map(str, plain.collect()))
    log, routes = read_table(spark, folder, "change_records"), cdc_jobs.routed_topic_targets(spark, folder)
    again = evolution.apply_with_new_fields(widened, log, routes)
    assert sorted(map(str, again.collect())) == sorted(map(str, widened.collect()))


def test_new_fields_come_from_the_change_that_set_the_row(spark):
    rows = [
        message(0, "c", None, {"id": 1, "Name": "N", "tags": [1, "x"]}), message(1, "u", None, {"id": 1, "tags": {"a": 1.50}}),
        message(2, "c", None, {"id": 2, "Name": "text"}), message(3, "c", None, {"id": 3}, topic="lake.core.other"),
    ]
    routes = spark.createDataFrame([(TOPIC, "core_accounts"), ("lake.core.other", "core_other")], "topic string, target_table string")
    base = spark.createDataFrame([("core_accounts", 9, *[None] * 7)], "target_table string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cdc.ACCOUNTS_SCHEMA))
    got = {r["id"]: r["new_fields"] for r in evolution.apply_with_new_fields(base, spark.createDataFrame(rows, LOG), routes).collect()}
    assert got == {1: {"Name": None, "tags": '{"a":1.5}'}, 2: {"Name": "text", "tags": None}, 3: {}, 9: {"Name": None, "tags": None}}
