"""Encrypted file delivery: exact round trip, one key per tenant, altered files refused."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tidemark.operators import delivery
from tidemark.plans import tenant_exports

ROWS = "recipient string, id long, name string, at timestamp, ok boolean"


@pytest.fixture
def made_up_delivery(spark, tmp_path):
    at = dt.datetime(2026, 3, 1, 4, 5, 6, 789)
    texts = [None, "", '"', '""', 'a,"b",c', " outer ", "\\N", "\\", '\\"', "é 漢", "#x", ","]
    rows = spark.createDataFrame([(who, i, text, at, None) for who in ("a", "A", " a", "") for i, text in enumerate(texts)], ROWS)
    keys = delivery.recipient_keys(rows.select("recipient").distinct(), bytes(range(32)))
    delivery.deliver(rows, keys, f"{tmp_path}/drop", rows_per_file=5)
    return rows, keys, tmp_path / "drop"


def read_back(spark, rows, keys, drop: Path) -> list[str]:
    schema = rows.drop("recipient").schema
    return sorted(map(str, delivery.open_delivery(spark, str(drop), keys, schema).collect()))


def test_round_trip(spark, made_up_delivery):
    rows, keys, drop = made_up_delivery
    assert read_back(spark, rows, keys, drop) == sorted(map(str, rows.collect()))
    assert len(list(drop.glob("recipient=*"))) == 4 and len(list(drop.glob("*/*.txt"))) > 4
    assert not any(b"outer" in f.read_bytes() for f in drop.glob("*/*.txt"))


def test_other_keys_and_altered_files_are_refused(spark, made_up_delivery):
    rows, keys, drop = made_up_delivery
    swapped = keys.where("recipient = 'a'").select("recipient").crossJoin(keys.where("recipient = 'A'").select("key"))
    with pytest.raises(Exception, match="altered"):
        read_back(spark, rows, swapped, drop)
    file = next(drop.glob("*/*.txt"))
    text = file.read_text()
    (file.parent / f".{file.name}.crc").unlink(missing_ok=True)
    file.write_text(text[:40] + ("A" if text[40] != "A" else "B") + text[41:])
    with pytest.raises(Exception, match="altered"):
        read_back(spark, rows, keys, drop)


@pytest.mark.parametrize("which", ["smallest", "odd"])
def test_every_account_reaches_its_tenant(spark, request, which):
    folder = request.getfixturevalue(which)
    got = tenant_exports.tenant_file_delivery(spark, folder)
    expected = tenant_exports.clean_account_text(spark, folder).where("org_id IS NOT NULL")
    assert sorted(map(str, got.drop("recipient").collect())) == sorted(map(str, expected.collect()))
    assert got.where(F.col("recipient").isNull()).count() == 0
