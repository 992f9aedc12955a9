"""The idle monitor as a stream over arriving offset polls.

Each micro-batch of polls is replayed over the state left by the previous
micro-batch (or the saved state at the start), and the new state table is
written after every micro-batch.  The replay itself is the closed-form,
window-based one of :func:`tidemark.operators.monitor.replay`; the stream
only carries its result from one micro-batch to the next.  A poll's readings
can be split over micro-batches, so the newest poll is held back until a later
one arrives; readers of the current state see it applied.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import monitor
from tidemark.operators.routing import route_topics, topic_names
from tidemark.streaming.epochs import EpochStore


def monitor_stream(
    spark: SparkSession,
    polls: DataFrame,
    routes: DataFrame,
    initial_state: DataFrame,
    root: str,
    checkpoint: str,
    keep_missing: bool = False,
    trigger: dict | None = None,
) -> tuple[StreamingQuery, Callable[[], DataFrame]]:
    """Start the monitor over the poll stream; returns the query and a reader of the current state."""
    store = EpochStore(spark, root)
    start = initial_state.select(*monitor.STATE_COLUMNS)

    def process(batch: DataFrame, epoch: int) -> None:
        prev = store.last_committed(before=epoch)
        state = store.read("state", prev) if prev is not None else start
        labelled = monitor.labelled_polls(batch, route_topics(topic_names(batch), routes))
        if prev is not None:
            labelled = labelled.unionByName(store.read("newest_poll", prev)).distinct()
        labelled = store.write(labelled, "polls", epoch)
        oldest, newest = labelled.agg(F.min("slot"), F.max("slot")).first()
        if oldest != newest:
            state = monitor.replay(labelled.where(F.col("slot") < newest), state, keep_missing)
        store.write(state, "state", epoch)
        store.write(labelled.where(F.col("slot") == newest), "newest_poll", epoch)
        store.commit(epoch)

    query = polls.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(
        **(trigger or {"availableNow": True})
    ).start()

    def current() -> DataFrame:
        last = store.last_committed()
        if last is None:
            return start
        state, newest = store.read("state", last).select(*monitor.STATE_COLUMNS), store.read("newest_poll", last)
        return state if newest.isEmpty() else monitor.replay(newest, state, keep_missing)

    return query, current
