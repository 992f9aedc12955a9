"""Idle monitoring of stream partitions from periodic end-offset polls.

The monitor keeps one state row per (target_table, topic, partition):
the newest end offset seen, when data last arrived, the current idle time and
a map ``yyyy-MM-dd -> (max_idle, total_idle)`` over the last eight calendar
days.  Each poll advances the state of the partitions it read.

Replaying thousands of polls one Spark job at a time would cost one job per
poll.  The state of a partition, however, depends only on its own polls, and
every field has a closed form over them: the newest offset is a running
maximum, the arrival time is the time of the last increase, the idle time is
that of the last non-keeping poll, and the map is a per-day aggregate.  A
replay is therefore a window over each partition's polls (bounded by the
polling cadence, not by data volume) plus one small per-day aggregate.

Two ways of treating a partition that a poll misses are supported:
``keep_missing=False`` drops its state (it restarts as new at its next poll),
``keep_missing=True`` carries the state forward unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.decode import utc_date

KEY = ["target_table", "topic", "partition"]
SLOT_MICROS = 600 * 1_000_000
# Days kept in the idle map before the current day.
MAP_DAYS_BACK = 7
DEFAULT_PRIORITY = 3

IDLE_ENTRY = T.StructType([T.StructField("max_idle", T.LongType()), T.StructField("total_idle", T.LongType())])
STATE_SCHEMA = T.StructType(
    [
        T.StructField("target_table", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("latest_offset", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("last_data_arrival_time", T.TimestampType()),
        T.StructField("idle_time", T.IntegerType()),
        T.StructField("idle_time_map", T.MapType(T.StringType(), IDLE_ENTRY)),
        T.StructField("priority", T.IntegerType()),
    ]
)
STATE_COLUMNS = STATE_SCHEMA.fieldNames()


def poll_slot(ts: Column | str) -> Column:
    """Index of the ten-minute UTC slot holding ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(SLOT_MICROS))


def _seconds(later: Column, earlier: Column) -> Column:
    """Whole-second difference of two instants, each truncated to its second."""
    return F.unix_seconds(later) - F.unix_seconds(earlier)


def labelled_polls(polls: DataFrame, topic_targets: DataFrame) -> DataFrame:
    """Distinct poll rows with their slot and target table (``topic_targets``: topic → target_table)."""
    return (
        polls.select("topic", "partition", "curr_offset", "recorded_at")
        .distinct()
        .join(topic_targets, "topic", "left")
        .select(
            F.coalesce("target_table", F.lit("unknown")).alias("target_table"),
            "topic",
            "partition",
            "curr_offset",
            "recorded_at",
            poll_slot("recorded_at").alias("slot"),
        )
    )


def _slot_index(polls: DataFrame) -> DataFrame:
    """Dense rank of every distinct poll slot, in time order.

    The slot list grows with the length of the replayed period (144 slots a
    day), not with the number of partitions or the data volume, so the
    un-partitioned ranking window runs over a small table.
    """
    slots = polls.select("slot").distinct()
    return slots.select("slot", F.row_number().over(Window.orderBy("slot")).alias("slot_idx"))


def replay(polls: DataFrame, state: DataFrame, keep_missing: bool = False) -> DataFrame:
    """State after applying every poll of ``polls`` in slot order to ``state``.

    ``polls`` comes from :func:`labelled_polls`; ``state`` has the state
    columns.  Returns the state after the last poll: with ``keep_missing``
    every partition that ever had state, otherwise the partitions of the last
    poll only.
    """
    state = state.select(*STATE_COLUMNS).dropDuplicates(KEY)
    indexed = polls.join(_slot_index(polls), "slot")
    key_w = Window.partitionBy(*KEY).orderBy("slot_idx")
    if keep_missing:
        segmented = indexed.withColumn("seg", F.lit(0))
        starts_at_first = F.lit(True)
    else:
        # Gaps and islands: runs of consecutive slots that all contain the partition.
        segmented = indexed.withColumn("seg", F.col("slot_idx") - F.row_number().over(key_w))
        starts_at_first = F.col("seg") == 0

    s0 = state.select(
        *KEY,
        F.lit(True).alias("s_has"),
        F.col("latest_offset").alias("s_offset"),
        F.col("recorded_at").alias("s_recorded"),
        F.col("last_data_arrival_time").alias("s_arrival"),
        F.col("idle_time").alias("s_idle"),
        F.col("idle_time_map").alias("s_map"),
        F.col("priority").alias("s_priority"),
    )
    rows = segmented.join(s0, KEY, "left")
    has = F.coalesce(F.col("s_has"), F.lit(False)) & starts_at_first
    rows = rows.withColumn("has", has)

    seg_w = Window.partitionBy(*KEY, "seg").orderBy("slot_idx")
    before = seg_w.rowsBetween(Window.unboundedPreceding, -1)
    upto = seg_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.row_number().over(seg_w) == 1
    first_offset = F.first("curr_offset").over(seg_w)

    rows = rows.withColumn("is_first", first).withColumn(
        # A new partition whose first reading failed keeps a NULL offset: no later
        # reading compares greater or equal to it.
        "frozen", ~F.col("has") & first_offset.isNull()
    )
    running_max = F.max("curr_offset").over(before)
    prev = F.when(F.col("has"), F.greatest(F.col("s_offset"), running_max)).otherwise(running_max)
    rows = rows.withColumn("prev_offset", F.when(~F.col("frozen"), prev))
    new_start = F.col("is_first") & ~F.col("has")
    equal = ~new_start & (F.col("curr_offset") == F.col("prev_offset"))
    greater = ~new_start & (F.col("curr_offset") > F.col("prev_offset"))
    rows = rows.withColumn("kind", F.when(new_start, "new").when(equal, "equal").when(greater, "greater"))

    arrival_mark = F.when(F.col("kind").isin("new", "greater"), F.col("recorded_at"))
    rows = rows.withColumn(
        "arrival",
        F.coalesce(F.last(arrival_mark, ignorenulls=True).over(upto), F.col("s_arrival")),
    )
    idle_mark = (
        F.when(F.col("kind") == "new", F.lit(-1))
        .when(F.col("kind") == "greater", F.lit(0))
        .when(F.col("kind") == "equal", _seconds(F.col("recorded_at"), F.col("arrival")))
    )
    prev_recorded = F.coalesce(F.lag("recorded_at").over(seg_w), F.col("s_recorded"))
    rows = rows.withColumn(
        "idle", F.coalesce(F.last(idle_mark, ignorenulls=True).over(upto), F.col("s_idle")).cast("int")
    ).withColumn(
        "inc",
        F.when(F.col("kind") == "equal", _seconds(F.col("recorded_at"), prev_recorded)).otherwise(F.lit(0)),
    ).withColumn(
        "latest",
        F.when(F.col("frozen"), F.lit(None).cast("bigint"))
        .when(new_start, F.col("curr_offset"))
        .otherwise(F.greatest(F.col("prev_offset"), F.col("curr_offset"))),
    ).withColumn("day", utc_date("recorded_at"))

    group = [*KEY, "seg"]
    per_day = rows.groupBy(*group, "day").agg(
        F.max("idle").cast("bigint").alias("d_max"), F.sum("inc").cast("bigint").alias("d_total")
    )
    days = per_day.groupBy(*group).agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.col("day").cast("string"), F.struct("d_max", "d_total")))
        ).alias("d_map")
    )
    last = rows.groupBy(*group).agg(
        F.max_by(
            F.struct("latest", "recorded_at", "arrival", "idle", "has", "s_map", "s_priority", "slot_idx"),
            "slot_idx",
        ).alias("_l")
    )
    if not keep_missing:
        # Only partitions read by the last poll keep a state.
        final_idx = indexed.agg(F.max("slot_idx")).first()[0]
        last = last.where(F.col("_l.slot_idx") == F.lit(final_idx))

    old_map = F.when(F.col("_l.has"), F.col("_l.s_map"))
    merged = F.map_zip_with(
        F.coalesce(old_map, F.create_map().cast(T.MapType(T.StringType(), IDLE_ENTRY))),
        F.col("d_map"),
        lambda _k, old, new: F.when(new.isNull(), old).otherwise(
            F.struct(
                F.greatest(F.coalesce(old["max_idle"], F.lit(0)), new["d_max"]).alias("max_idle"),
                (F.coalesce(old["total_idle"], F.lit(0)) + new["d_total"]).alias("total_idle"),
            )
        ),
    )
    horizon = F.date_sub(utc_date("_l.recorded_at"), MAP_DAYS_BACK)
    final_map = F.map_filter(merged, lambda k, _v: F.to_date(k) >= horizon)
    polled = last.join(days, group).select(
        *KEY,
        F.col("_l.latest").alias("latest_offset"),
        F.col("_l.recorded_at").alias("recorded_at"),
        F.col("_l.arrival").alias("last_data_arrival_time"),
        F.col("_l.idle").alias("idle_time"),
        final_map.cast(T.MapType(T.StringType(), IDLE_ENTRY)).alias("idle_time_map"),
        F.coalesce(F.when(F.col("_l.has"), F.col("_l.s_priority")), F.lit(DEFAULT_PRIORITY))
        .cast("int")
        .alias("priority"),
    )
    if not keep_missing:
        return polled
    never_polled = state.join(polled.select(*KEY), KEY, "left_anti")
    return polled.unionByName(never_polled.select(*STATE_COLUMNS))


def daily_breakdown(state: DataFrame) -> DataFrame:
    """One row per state row and idle-map entry: that day's longest and total idle seconds."""
    return state.select(*KEY, F.explode("idle_time_map").alias("k", "v")).select(
        *KEY,
        F.to_date("k").alias("day"),
        F.col("v.max_idle").alias("max_idle"),
        F.col("v.total_idle").alias("total_idle"),
    )


def stale(state: DataFrame, hours: float = 6.0) -> DataFrame:
    """Partitions whose last data arrived more than ``hours`` before their last poll."""
    idle_hours = (F.unix_micros("recorded_at") - F.unix_micros("last_data_arrival_time")) / F.lit(3600 * 1_000_000)
    return state.select(*KEY, "last_data_arrival_time", idle_hours.alias("idle_hours")).where(
        F.col("idle_hours") > hours
    )


def _distinct_readings(polls: DataFrame) -> DataFrame:
    return polls.select("topic", "partition", "curr_offset", "recorded_at").distinct().where(
        F.col("curr_offset").isNotNull()
    )


def poll_gaps(polls: DataFrame) -> DataFrame:
    """Per partition: poll slots that saw it, slots that missed it and failed reads."""
    slotted = polls.select("topic", "partition", "curr_offset", poll_slot("recorded_at").alias("slot"))
    total = slotted.agg(F.count_distinct("slot")).first()[0]
    return slotted.groupBy("topic", "partition").agg(
        F.count_distinct("slot").alias("polls_seen"),
        F.count_distinct(F.when(F.col("curr_offset").isNull(), F.col("slot"))).alias("null_reads"),
    ).select(
        "topic",
        "partition",
        "polls_seen",
        (F.lit(total) - F.col("polls_seen")).cast("bigint").alias("polls_missing"),
        "null_reads",
    )


def offset_resets(polls: DataFrame) -> DataFrame:
    """Readings whose end offset is smaller than the partition's previous reading."""
    w = Window.partitionBy("topic", "partition").orderBy("recorded_at")
    return (
        _distinct_readings(polls)
        .withColumn("previous_offset", F.lag("curr_offset").over(w))
        .where(F.col("curr_offset") < F.col("previous_offset"))
        .select("topic", "partition", "recorded_at", "previous_offset", "curr_offset")
    )


def hourly_activity(polls: DataFrame) -> DataFrame:
    """Messages produced per partition and UTC hour, from growth between successive readings."""
    w = Window.partitionBy("topic", "partition").orderBy("recorded_at")
    growth = F.col("curr_offset") - F.lag("curr_offset").over(w)
    hour = F.timestamp_micros(
        F.floor(F.unix_micros("recorded_at") / F.lit(3600 * 1_000_000)) * F.lit(3600 * 1_000_000)
    )
    return (
        _distinct_readings(polls)
        .select("topic", "partition", hour.alias("hour_start"), growth.alias("_g"))
        .where(F.col("_g").isNotNull())
        .groupBy("topic", "partition", "hour_start")
        .agg(F.sum(F.greatest(F.col("_g"), F.lit(0))).cast("bigint").alias("messages"))
    )


def topics_for_run(state: DataFrame) -> DataFrame:
    """Topics to load: priority 1 continuously, priority 2 with zero idle time in catch-up mode."""
    continuous = state.where(F.col("priority") == 1).select(F.lit("continuous").alias("mode"), "topic", "target_table")
    catch_up = state.where((F.col("priority") == 2) & (F.col("idle_time") == 0)).select(
        F.lit("catch_up").alias("mode"), "topic", "target_table"
    )
    return continuous.unionByName(catch_up).distinct()


def flatten_state(state: DataFrame) -> DataFrame:
    """The state with its idle map as JSON text, for destinations without a map type."""
    return state.select(
        *[c if c != "idle_time_map" else F.to_json("idle_time_map").alias("idle_time_map") for c in STATE_COLUMNS]
    )
