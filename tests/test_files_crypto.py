"""File listing and ingestion, and authenticated payload encryption."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidemark.functions import crypto

# A made-up key for the tests.
KEY = bytes(range(32))


def test_round_trip_and_tamper_detection(spark):
    df = spark.createDataFrame([(1, "hello"), (2, ""), (3, None), (4, "zürich 東京")], "id bigint, t string")
    enc = crypto.encrypt_columns(df, ["t"], KEY)
    # Change the last byte of row 4's payload (part of the authentication tag).
    last = F.substring("t", F.length("t"), 1)
    changed = F.when(last == F.unhex(F.lit("00")), F.unhex(F.lit("01"))).otherwise(F.unhex(F.lit("00")))
    tampered = enc.withColumn(
        "t", F.when(F.col("id") == 4, F.concat(F.substring("t", 1, F.length("t") - 1), changed)).otherwise(F.col("t"))
    )
    got = {r["id"]: (r["t"], r["authentic"]) for r in crypto.decrypt_text(tampered, "t", KEY, ["id"]).collect()}
    assert got[1] == ("hello", True)
    assert got[2] == ("", True)
    assert got[3] == (None, True)
    assert got[4] == (None, False)
    wrong = {r["id"]: r["authentic"] for r in crypto.decrypt_text(enc, "t", bytes(32), ["id"]).collect()}
    assert wrong == {1: False, 2: False, 3: True, 4: False}


def test_key_length_is_checked():
    with pytest.raises(ValueError):
        crypto.encrypt("t", b"short")
