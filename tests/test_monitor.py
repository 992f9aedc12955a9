"""Idle monitor: replays against a poll-by-poll simulation, audits against SQL."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from tests.oracle import assert_same
from tidemark.operators import monitor
from tidemark.operators.routing import route_topics, topic_names
from tidemark.plans import monitoring
from tidemark.plans import monitoring_sql as sql
from tidemark.sources.lake import read_table


def _secs(t: dt.datetime) -> int:
    return int(t.replace(tzinfo=dt.UTC).timestamp() // 1) if t.tzinfo is None else int(t.timestamp() // 1)


def simulate(folder: str, targets: dict[str, str], keep_missing: bool, first_poll_only: bool = False) -> dict:
    """Apply the monitor step poll by poll in plain Python; return key -> state tuple."""
    polls = {
        (r["topic"], r["partition"], r["curr_offset"], r["recorded_at"])
        for r in pq.read_table(f"{folder}/offset_polls.parquet").to_pylist()
    }
    by_slot: dict[int, list] = {}
    for topic, part, cur, t in polls:
        slot = int(t.timestamp() * 1_000_000) // monitor.SLOT_MICROS
        by_slot.setdefault(slot, []).append((topic, part, cur, t))
    slots = sorted(by_slot)
    if first_poll_only:
        slots = slots[:1]
    state = {}
    for r in pq.read_table(f"{folder}/ingestion_state.parquet").to_pylist():
        m = None if r["idle_time_map"] is None else dict(r["idle_time_map"])
        state[(r["target_table"], r["topic"], r["partition"])] = (
            r["latest_offset"], r["recorded_at"], r["last_data_arrival_time"], r["idle_time"], m, r["priority"]
        )
    for slot in slots:
        new = {}
        for topic, part, cur, t in by_slot[slot]:
            key = (targets.get(topic, "unknown"), topic, part)
            s = state.get(key)
            if s is None:
                latest, arrival, idle, inc, m, prio = cur, t, -1, 0, {}, None
            else:
                latest, recorded, arrival, idle, m, prio = s
                inc = 0
                if cur is not None and latest is not None and cur == latest:
                    idle = _secs(t) - _secs(arrival)
                    inc = _secs(t) - _secs(recorded)
                elif cur is not None and latest is not None and cur > latest:
                    latest, arrival, idle = cur, t, 0
            day = t.astimezone(dt.UTC).date()
            m = dict(m or {})
            old = m.get(day.isoformat()) or {}
            m[day.isoformat()] = {
                "max_idle": max(old.get("max_idle") if old.get("max_idle") is not None else 0, idle),
                "total_idle": (old.get("total_idle") or 0) + inc,
            }
            m = {k: v for k, v in m.items() if dt.date.fromisoformat(k) >= day - dt.timedelta(days=7)}
            new[key] = (latest, t, arrival, idle, m, 3 if prio is None else prio)
        if keep_missing:
            state.update(new)
        else:
            state = new
    return state


def _as_dict(df) -> dict:
    out = {}
    for r in df.collect():
        m = None if r.idle_time_map is None else {k: v.asDict() for k, v in r.idle_time_map.items()}
        out[(r.target_table, r.topic, r.partition)] = (
            r.latest_offset, r.recorded_at, r.last_data_arrival_time, r.idle_time, m, r.priority
        )
    return out


def _norm(state: dict) -> dict:
    def ts(t):
        return None if t is None else t.astimezone(dt.UTC).replace(tzinfo=None) if t.tzinfo else t

    return {
        k: (v[0], ts(v[1]), ts(v[2]), v[3], None if v[4] is None else {a: dict(b) for a, b in v[4].items()}, v[5])
        for k, v in state.items()
    }


def _targets(spark, folder):
    polls = read_table(spark, folder, "offset_polls")
    routed = route_topics(topic_names(polls), read_table(spark, folder, "topic_routes"))
    return {r.topic: r.target_table for r in routed.collect()}


@pytest.mark.parametrize("keep_missing", [False, True])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_replay_matches_simulation(spark, request, which, keep_missing):
    folder = request.getfixturevalue(which)
    job = monitoring.monitor_replay_keep_missing if keep_missing else monitoring.monitor_replay
    got = _norm(_as_dict(job(spark, folder)))
    want = _norm(simulate(folder, _targets(spark, folder), keep_missing))
    assert got == want


def test_step_matches_simulation(spark, sf001):
    got = _norm(_as_dict(monitoring.monitor_step(spark, sf001)))
    want = _norm(simulate(sf001, _targets(spark, sf001), False, first_poll_only=True))
    assert got == want


def test_small_chunks_give_the_same_state(spark, sf001, tmp_path):
    polls = monitoring._polls(spark, sf001)
    state = monitoring._state(spark, sf001)
    one_go = _as_dict(monitor.replay(polls, state))
    chunked = _as_dict(monitoring.replay_resumable(spark, polls, state, str(tmp_path / "s"), polls_per_chunk=50))
    assert one_go == chunked


def test_replay_resumes_from_written_chunks(spark, sf001, tmp_path):
    polls = monitoring._polls(spark, sf001)
    state = monitoring._state(spark, sf001)
    store = str(tmp_path / "s")
    first = _as_dict(monitoring.replay_resumable(spark, polls, state, store))
    # A second run over the same store reuses every written chunk and gives the same state.
    again = _as_dict(monitoring.replay_resumable(spark, polls, state, store))
    assert first == again


@pytest.mark.parametrize(
    "job,query",
    [
        (monitoring.poll_gap_audit, sql.POLL_GAP_AUDIT),
        (monitoring.offset_reset_events, sql.OFFSET_RESET_EVENTS),
        (monitoring.partition_activity_hourly, sql.PARTITION_ACTIVITY_HOURLY),
        (monitoring.topics_for_run, sql.SELECT_TOPICS_FOR_RUN),
    ],
)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_audits_match_sql(spark, request, which, job, query):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, query)


def test_flat_export_round_trips(spark, sf001):
    flat = {(r.target_table, r.topic, r.partition): r.idle_time_map for r in monitoring.state_flat_export(spark, sf001).collect()}
    raw = pq.read_table(f"{sf001}/ingestion_state.parquet").to_pylist()
    for r in raw:
        text = flat[(r["target_table"], r["topic"], r["partition"])]
        if r["idle_time_map"] is None:
            assert text is None
        else:
            assert json.loads(text) == {k: dict(v) for k, v in dict(r["idle_time_map"]).items()}


def test_a_replay_goes_on_in_its_run_folder(spark, sf001, tmp_path, monkeypatch):
    run = str(tmp_path / "run")
    first = _as_dict(monitoring.monitor_replay(spark, sf001, run))
    monkeypatch.setattr(monitoring.monitor, "replay", None)  # nothing is left to replay
    assert _as_dict(monitoring.monitor_replay(spark, sf001, run)) == first
