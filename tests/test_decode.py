"""The change-log decoder against a plain-Python decoding of the same envelopes."""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import decimal
import json
import re
from collections import Counter

import pytest

from tidemark.plans import cdc_jobs
from tidemark.sources.lake import read_table

PADDED = re.compile(r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$")
UTC = dt.UTC


def raw_text(v):
    """A payload field's raw text, as a JSON value read into a text column."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def strip_quotes(s):
    return s[1:-1] if s is not None and len(s) >= 2 and s[0] == '"' and s[-1] == '"' else s


def b64(s):
    if not s or not PADDED.match(s):
        return None
    try:
        return base64.b64decode(s, validate=True)
    except binascii.Error:
        return None


def amount(s):
    raw = b64(s)
    if not raw:
        return None
    n = int.from_bytes(raw, "big", signed=True)
    if abs(n) >= 10**18:
        return None
    return decimal.Decimal(n).scaleb(-2)


def timestamp(s):
    s = strip_quotes(s)
    if s is None:
        return None
    if re.match(r"^\d{4}-\d{2}-\d{2}", s):
        try:
            t = dt.datetime.fromisoformat(s)
        except ValueError:
            return None
        return t.replace(tzinfo=UTC) if t.tzinfo is None else t.astimezone(UTC)
    if re.fullmatch(r"\d+", s):
        n, k = int(s), len(s)
        epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
        if k == 10:
            return epoch + dt.timedelta(seconds=n)
        if k in (12, 13):
            return epoch + dt.timedelta(milliseconds=n)
        if 15 <= k <= 17:
            return epoch + dt.timedelta(microseconds=n)
    return None


def date(s):
    s = strip_quotes(s)
    if s is not None and re.fullmatch(r"\d{4,5}", s):
        return dt.date(1970, 1, 1) + dt.timedelta(days=int(s))
    t = timestamp(s)
    return None if t is None else t.astimezone(UTC).date()


def text(s):
    if s is None or s == "":
        return None
    raw = b64(s)
    if raw is not None:
        try:
            return raw.decode("utf-8")
        except UnicodeDecodeError:
            return s
    return s


def boolean(s):
    return True if s in ("true", "TRUE", "1") else False if s in ("false", "FALSE", "0") else None


def integral(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63 else None


def decode_row(r):
    try:
        env = json.loads(r["value"]) if r["value"] is not None else None
    except ValueError:
        return None
    if not isinstance(env, dict) or env.get("op") is None:
        return None
    op = raw_text(env["op"])
    p = env.get("before") if op == "d" else env.get("after")
    p = p if isinstance(p, dict) else {}
    f = {k: raw_text(p.get(k)) for k in ["org_id", "name", "amount", "active", "born", "updated", "description"]}
    ts = r["timestamp"].astimezone(UTC) if r["timestamp"].tzinfo else r["timestamp"].replace(tzinfo=UTC)
    return (
        r["topic"], r["partition"], r["offset"], r["batch_id"], ts, op,
        integral(p.get("id")), f["org_id"], f["name"], amount(f["amount"]), boolean(f["active"]),
        date(f["born"]), timestamp(f["updated"]), text(f["description"]),
    )


COLUMNS = ["topic", "partition", "offset", "batch_id", "ts", "op", "id", "org_id", "name", "amount", "active", "born", "updated", "description"]


def _norm(v):
    if isinstance(v, dt.datetime):
        return (v.astimezone(UTC) if v.tzinfo else v.replace(tzinfo=UTC)).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    return v


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_decoder_matches_python(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = read_table(spark, folder, "change_records").collect()
    want = Counter(tuple(_norm(v) for v in d) for d in (decode_row(r) for r in raw) if d is not None)
    got = Counter(tuple(_norm(r[c]) for c in COLUMNS) for r in cdc_jobs.decode_change_log(spark, folder).collect())
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing)[:2]}; extra {list(extra)[:2]}"
