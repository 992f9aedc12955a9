"""Audits and profiles of the raw change log (the "bronze" table).

Every query here is a partially-aggregated ``groupBy`` or a window over
bounded partitions.  Ordered scans along a broker partition (which can hold a
large share of all rows) are split into fixed offset blocks, so no single task
ever sorts a whole partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.decode import (
    decode_boolean,
    decode_date,
    decode_decimal,
    decode_integral,
    decode_timestamp,
    utc_date,
)
from tidemark.operators.cdc import ACCOUNTS_SCHEMA, MESSAGE_ID, envelope_schema, unwrap_envelope
from tidemark.operators.routing import join_routes

# Offsets per block when walking a broker partition in offset order.
OFFSET_BLOCK = 1 << 16


def read_bronze_batch(bronze: DataFrame, topic: str, batch_id: int) -> DataFrame:
    """One topic's rows of one landing batch; prunes partitions on a partitioned log."""
    return bronze.where((F.col("topic") == topic) & (F.col("batch_id") == batch_id))


def distinct_messages(bronze: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (topic, partition, offset), carrying ``columns`` of its first landing."""
    carried = [c for c in columns if c not in MESSAGE_ID]
    return (
        bronze.groupBy(*MESSAGE_ID)
        .agg(F.min_by(F.struct(*carried), F.col("batch_id")).alias("_m"))
        .select(*MESSAGE_ID, *[F.col(f"_m.{c}").alias(c) for c in carried])
    )


def replay_audit(bronze: DataFrame) -> DataFrame:
    """Messages landed more than once, with how many copies and which batches."""
    return (
        bronze.groupBy(*MESSAGE_ID)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("batch_id").alias("batches"),
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
        )
        .where(F.col("copies") > 1)
    )


def high_watermarks(bronze: DataFrame) -> DataFrame:
    """Next offset, distinct messages and newest timestamp per topic partition."""
    return bronze.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("next_offset"),
        F.count_distinct("offset").alias("messages"),
        F.max("timestamp").alias("last_timestamp"),
    )


def partition_skew(bronze: DataFrame) -> DataFrame:
    """How unevenly each topic's distinct messages spread over its partitions."""
    per_partition = bronze.groupBy("topic", "partition").agg(F.count_distinct("offset").alias("n"))
    return per_partition.groupBy("topic").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum("n").alias("messages"),
        F.max("n").alias("max_partition_messages"),
    ).select(
        "topic",
        "partitions",
        "messages",
        "max_partition_messages",
        (F.col("max_partition_messages") / (F.col("messages") / F.col("partitions"))).alias("skew"),
    )


def late_arrivals(bronze: DataFrame, threshold_seconds: int = 3600, block: int = OFFSET_BLOCK) -> DataFrame:
    """Messages whose timestamp lags the newest earlier-offset message of the partition.

    ``prior_max`` is the running maximum of timestamps along offsets.  It is
    computed per offset block (a window over bounded partitions) plus a carry
    from all earlier blocks (a window over the small block summary).
    """
    msgs = distinct_messages(bronze, [*MESSAGE_ID, "timestamp"]).withColumn(
        "_block", F.floor(F.col("offset") / F.lit(block))
    )
    blocks = msgs.groupBy("topic", "partition", "_block").agg(F.max("timestamp").alias("_bmax"))
    carry_w = Window.partitionBy("topic", "partition").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carries = blocks.select("topic", "partition", "_block", F.max("_bmax").over(carry_w).alias("_carry"))
    in_block = Window.partitionBy("topic", "partition", "_block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_prior = msgs.withColumn("_local", F.max("timestamp").over(in_block)).join(
        carries, ["topic", "partition", "_block"], "left"
    )
    prior = F.greatest("_local", "_carry")
    lag = F.unix_micros(prior) - F.unix_micros(F.col("timestamp"))
    return with_prior.where(lag > F.lit(threshold_seconds * 1_000_000)).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.floor(lag / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds"),
    )


def key_change_topk(
    bronze: DataFrame, k: int = 10, key: str = "id", schema: T.StructType = ACCOUNTS_SCHEMA
) -> DataFrame:
    """Per topic, the ``k`` keys changed most often (ties by key ascending).

    The ranking filter lets Spark insert a partial per-topic limit before the
    shuffle, so only ``k`` candidates per topic and task are exchanged.
    """
    changes = unwrap_envelope(bronze, schema).select(
        *MESSAGE_ID, decode_integral(F.col("payload")[key]).alias(key)
    )
    per_msg = changes.where(F.col(key).isNotNull()).groupBy(*MESSAGE_ID).agg(F.first(key).alias(key))
    counts = per_msg.groupBy("topic", key).agg(F.count(F.lit(1)).alias("changes"))
    w = Window.partitionBy("topic").orderBy(F.desc("changes"), F.asc(key))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("topic", "rank", key, "changes")
    )


def key_sketches_daily(bronze: DataFrame, key: str = "id", log_size: int = 14, schema: T.StructType = ACCOUNTS_SCHEMA) -> DataFrame:
    """A theta sketch of the distinct keys changed per topic and UTC day, as ``topic, day, keys``.

    Sketches can be stored and merged, so a day's count, or any period's, needs the
    log only once.  They are exact up to 2 ** ``log_size`` keys and about 0.8 % off
    beyond.
    """
    changes = unwrap_envelope(bronze, schema).select("topic", utc_date("ts").alias("day"), decode_integral(F.col("payload")[key]).alias(key))
    return changes.where(F.col(key).isNotNull()).groupBy("topic", "day").agg(F.theta_sketch_agg(key, log_size).alias("keys"))


def distinct_keys(sketches: DataFrame, by: list[str], log_size: int = 14) -> DataFrame:
    """The number of distinct keys per ``by``, from merged sketches."""
    return sketches.groupBy(*by).agg(F.theta_sketch_estimate(F.theta_union_agg("keys", log_size)).cast("double").alias("approx_keys"))


def landing_delays_daily(bronze: DataFrame) -> DataFrame:
    """How long each topic's messages waited to be landed, per UTC day of their time.

    Every message counts once, with the run that landed it first.  Delays are
    counted before they are ranked, so a busy topic's day is ranked by its
    different delays, not by its messages.
    """
    landed = bronze.groupBy(*MESSAGE_ID).agg(F.min("batch_id").alias("batch_id"), F.min_by("timestamp", "batch_id").alias("ts"))
    seconds = F.floor((F.col("batch_id") * 1_000_000 - F.unix_micros("ts")) / 1_000_000)
    counts = landed.groupBy("topic", utc_date("ts").alias("day"), seconds.alias("seconds")).agg(F.count(F.lit(1)).alias("n"))
    of_day = Window.partitionBy("topic", "day")
    ranked = counts.select("*", F.sum("n").over(of_day.orderBy("seconds")).alias("upto"), F.sum("n").over(of_day).alias("messages"))

    def at_share(percent: int) -> Column:
        return F.min(F.when(F.col("upto") * 100 >= F.col("messages") * percent, F.col("seconds")))

    return ranked.groupBy("topic", "day").agg(
        F.max("messages").alias("messages"), at_share(50).alias("p50_seconds"), at_share(95).alias("p95_seconds"), F.max("seconds").alias("max_seconds")
    )


def payload_field_drift(bronze: DataFrame, known_fields: list[str]) -> DataFrame:
    """Top-level payload fields outside the target schema, per topic."""
    loose = T.StructType(
        [
            T.StructField("op", T.StringType()),
            T.StructField("before", T.MapType(T.StringType(), T.StringType())),
            T.StructField("after", T.MapType(T.StringType(), T.StringType())),
        ]
    )
    env = F.from_json("value", loose)
    fields = bronze.select(*MESSAGE_ID, "timestamp", env.alias("_e")).where(F.col("_e.op").isNotNull())
    names = F.array_union(
        F.coalesce(F.map_keys("_e.before"), F.array().cast("array<string>")),
        F.coalesce(F.map_keys("_e.after"), F.array().cast("array<string>")),
    )
    known = F.array(*[F.lit(f) for f in known_fields])
    unknown = fields.select(*MESSAGE_ID, "timestamp", F.explode(F.array_except(names, known)).alias("field"))
    return unknown.groupBy("topic", "field").agg(
        F.count_distinct("partition", "offset").alias("messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def decode_failure_profile(bronze: DataFrame, schema: T.StructType = ACCOUNTS_SCHEMA) -> DataFrame:
    """Per topic and typed field: present raw values and how many failed to decode."""
    checks = {
        "amount": lambda raw: decode_decimal(raw, 18, 2),
        "active": decode_boolean,
        "born": decode_date,
        "updated": decode_timestamp,
    }
    changes = unwrap_envelope(bronze, schema)
    msgs = changes.groupBy(*MESSAGE_ID).agg(F.min_by("payload", "batch_id").alias("payload"))
    stacked = msgs.select(
        "topic",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("field"),
                        F.col("payload")[name].isNotNull().alias("present"),
                        (F.col("payload")[name].isNotNull() & fn(F.col("payload")[name]).isNull()).alias(
                            "failed"
                        ),
                    )
                    for name, fn in checks.items()
                ]
            )
        ).alias("_f"),
    )
    return (
        stacked.groupBy("topic", F.col("_f.field").alias("field"))
        .agg(
            F.count_if("_f.present").alias("present"),
            F.count_if("_f.failed").alias("failed"),
        )
        .where(F.col("present") > 0)
        .withColumn("failed_share", F.col("failed") / F.col("present"))
    )


def quarantine(bronze: DataFrame, routed_topics: DataFrame, key: str = "id", schema: T.StructType = ACCOUNTS_SCHEMA) -> DataFrame:
    """Landed messages that cannot be applied, with the first failing check as reason.

    Tombstones are never quarantined.  Checks in order: ``unparseable`` (not a
    JSON object with an op), ``null_key`` (no decodable key), ``unrouted``
    (topic not of three parts or without a route).  The raw key and value are
    kept so rows can be inspected and replayed.
    """
    env = F.from_json("value", envelope_schema(schema.fieldNames()))
    op = env["op"]
    payload = F.when(op == "d", env["before"]).otherwise(env["after"])
    routed = routed_topics.select("topic", F.lit(True).alias("_routed"))
    rows = join_routes(bronze.where(F.col("value").isNotNull()), routed, "left")
    reason = (
        F.when(op.isNull(), F.lit("unparseable"))
        .when(decode_integral(payload[key]).isNull(), F.lit("null_key"))
        .when(F.col("_routed").isNull(), F.lit("unrouted"))
    )
    return rows.select(
        "topic", "partition", "offset", "batch_id", "key", "value", "timestamp", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def tenant_change_activity_daily(bronze: DataFrame, topic: str, schema: T.StructType = ACCOUNTS_SCHEMA) -> DataFrame:
    """Per tenant and UTC day: changes, deletes and distinct accounts touched."""
    changes = unwrap_envelope(bronze.where(F.col("topic") == topic), schema)
    msgs = changes.groupBy(*MESSAGE_ID).agg(
        F.min_by(F.struct("ts", "op", "payload"), "batch_id").alias("_m")
    )
    rows = msgs.select(
        F.col("_m.payload.org_id").alias("org_id"),
        utc_date("_m.ts").alias("day"),
        F.col("_m.op").alias("op"),
        decode_integral(F.col("_m.payload.id")).alias("id"),
    )
    return rows.groupBy("org_id", "day").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("op") == "d").alias("deletes"),
        F.count_distinct("id").alias("accounts"),
    )
