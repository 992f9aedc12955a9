"""Ingestion monitoring jobs over a lake folder: replays, audits and exports.

The replays start from the saved monitor state and apply the recorded offset
polls.  They run in chunks of polls; after each chunk the state is written
to the run's folder on shared storage.  A replay that is called again with the
same ``run`` folder goes on after the last written chunk.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import monitor
from tidemark.operators.routing import route_topics, topic_names
from tidemark.sources.lake import materialize, read_table, run_folder, shared_root, table_exists, write_table

# The first poll of the recorded period: the ten minutes from 2026-06-22 00:00 UTC.
FIRST_POLL_START = dt.datetime(2026, 6, 22, tzinfo=dt.UTC)
# Poll slots per chunk of a resumable replay: three days of ten-minute polls.
POLLS_PER_CHUNK = 432


def _polls(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, "offset_polls")
    targets = route_topics(topic_names(raw), read_table(spark, folder, "topic_routes"))
    return monitor.labelled_polls(raw, targets)


def _state(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ingestion_state").select(*monitor.STATE_COLUMNS)


def replay_resumable(
    spark: SparkSession,
    polls: DataFrame,
    state: DataFrame,
    store: str,
    keep_missing: bool = False,
    polls_per_chunk: int = POLLS_PER_CHUNK,
) -> DataFrame:
    """Replay ``polls`` over ``state`` chunk by chunk, keeping each chunk's result in ``store``.

    Chunks are consecutive runs of ``polls_per_chunk`` poll slots.  A chunk
    whose result already exists in ``store`` is skipped, so calling this again
    with the same ``store`` after a failure resumes at the first missing chunk.
    """
    # The labelled polls feed every chunk and several steps of each replay; they
    # are checkpointed once to the shared checkpoint folder instead of being
    # re-derived from the raw polls each time.
    shared_root(spark)
    polls = polls.checkpoint(eager=True)
    slot_chunk = F.floor(F.col("slot") / F.lit(polls_per_chunk))
    chunks = [r[0] for r in polls.select(slot_chunk.alias("c")).distinct().orderBy("c").collect()]
    current = state
    for chunk in chunks:
        path = f"{store}/chunk={chunk:08d}"
        if not table_exists(spark, path):
            step = monitor.replay(polls.where(slot_chunk == chunk), current, keep_missing)
            write_table(step, path)
        current = spark.read.parquet(path)
    return current


def monitor_step(spark: SparkSession, folder: str) -> DataFrame:
    """The saved state advanced by the first poll; the state table is replaced by the result."""
    start = int(FIRST_POLL_START.timestamp() * 1_000_000) // monitor.SLOT_MICROS
    polls = _polls(spark, folder).where(F.col("slot") == start)
    new_state = monitor.replay(polls, _state(spark, folder))
    return materialize(new_state, f"{run_folder(spark, 'monitor_step')}/ingestion_state")


def monitor_replay(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Final monitor state after every poll; a partition missed by a poll restarts as new."""
    store = f"{run or run_folder(spark, 'monitor_replay')}/state"
    return replay_resumable(spark, _polls(spark, folder), _state(spark, folder), store)


def monitor_replay_keep_missing(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Final monitor state after every poll; a missed partition keeps its state."""
    store = f"{run or run_folder(spark, 'monitor_replay_keep')}/state"
    return replay_resumable(spark, _polls(spark, folder), _state(spark, folder), store, keep_missing=True)


def idle_daily_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition and day of the final state: longest and total idle seconds."""
    return monitor.daily_breakdown(monitor_replay(spark, folder))


def stale_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Partitions of the final state without new data for more than six hours."""
    return monitor.stale(monitor_replay(spark, folder), 6.0)


def topics_for_run(spark: SparkSession, folder: str) -> DataFrame:
    """Topics the loader runs continuously and in catch-up mode."""
    return monitor.topics_for_run(read_table(spark, folder, "ingestion_state"))


def poll_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: polls seen, missed and failed reads."""
    return monitor.poll_gaps(read_table(spark, folder, "offset_polls"))


def offset_reset_events(spark: SparkSession, folder: str) -> DataFrame:
    """Readings where a partition's end offset went backwards."""
    return monitor.offset_resets(read_table(spark, folder, "offset_polls"))


def partition_activity_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Messages produced per partition and hour, from offset growth."""
    return monitor.hourly_activity(read_table(spark, folder, "offset_polls"))


def state_flat_export(spark: SparkSession, folder: str) -> DataFrame:
    """The saved state with its idle map as JSON text, written over the destination table."""
    flat = monitor.flatten_state(read_table(spark, folder, "ingestion_state"))
    return materialize(flat, f"{run_folder(spark, 'state_export')}/ingestion_state_flat")
