"""End-to-end change-capture jobs over a lake folder.

Each job takes ``(spark, folder)``: ``folder`` holds the lake tables as
``<name>.parquet``.  Jobs that write results put them in a fresh run folder
under the cluster's shared checkpoint folder and return what they wrote, read
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import bronze as bronze_ops
from tidemark.operators import audit, cdc, chains, evolution, history, replay
from tidemark.operators.routing import effective_routes, route_topics, split_topics, subscriptions, topic_names
from tidemark.sources.lake import materialize, read_table, run_folder, write_table
from tidemark.sources.versions import VersionedTable, compact_table

ACCOUNTS_TOPIC = "lake.core.accounts"
ACCOUNTS_TARGET = "core_accounts"
SLICE_BATCH_ID = 1781092800
#: Route of the retired accounts table, whose messages land without one: schema, table, target prefix.
ARCHIVE_ROUTE = ("legacy", "old_accounts", "archive")


def _bronze(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "change_records")


def decode_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every parsed change of the raw log with its payload decoded to the target types."""
    return cdc.decode_changes(_bronze(spark, folder))


def apply_accounts_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The accounts table after applying its topic's change log batch by batch.

    Deletes win inside a batch, replays count once, NULL keys are skipped (and
    counted into a side table).  The new current table is written, then read back.
    """
    out = run_folder(spark, "apply_accounts")
    log = _bronze(spark, folder).where(F.col("topic") == ACCOUNTS_TOPIC)
    keyed = cdc.keyed_changes(log, ["id"])
    write_table(cdc.count_null_keys(keyed, ["id"]), f"{out}/skipped_null_keys")
    new = cdc.apply_changes(read_table(spark, folder, "accounts"), log, ["id"], deletes_win=True)
    return materialize(new, f"{out}/current")


def apply_accounts_by_event_order(spark: SparkSession, folder: str) -> DataFrame:
    """The accounts table where each key's last event wins, however the log was batched."""
    log = _bronze(spark, folder).where(F.col("topic") == ACCOUNTS_TOPIC)
    return cdc.apply_changes(read_table(spark, folder, "accounts"), log, ["id"], deletes_win=False)


def account_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every account, with the time in which it was current."""
    log = _bronze(spark, folder).where(F.col("topic") == ACCOUNTS_TOPIC)
    return history.row_versions(read_table(spark, folder, "accounts"), log)


def routed_topic_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Topic → target table for every routed topic of the raw log."""
    topics = topic_names(_bronze(spark, folder))
    return route_topics(topics, read_table(spark, folder, "topic_routes"), keep_unknown=False)


def apply_routed_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Every routed target table after its topics' changes, written one folder per target.

    ``core_accounts`` starts from the accounts table; other targets start
    empty and are created with the accounts schema even when no change
    reaches them.
    """
    out = run_folder(spark, "apply_routed")
    routes = routed_topic_targets(spark, folder)
    all_targets = effective_routes(read_table(spark, folder, "topic_routes")).select("target_table").distinct()
    base = read_table(spark, folder, "accounts").select(
        F.lit(ACCOUNTS_TARGET).alias("target_table"), *cdc.ACCOUNTS_SCHEMA.fieldNames()
    )
    merged = cdc.apply_routed(base, _bronze(spark, folder), routes, ["id"])
    write_table(merged, f"{out}/targets", partition_by=["target_table"])
    written = spark.read.parquet(f"{out}/targets")
    # Targets with no rows get an empty, schema-only table of their own.
    empty = all_targets.join(written.select("target_table").distinct(), "target_table", "left_anti")
    for row in empty.collect():
        spark.createDataFrame([], cdc.ACCOUNTS_SCHEMA).write.mode("ignore").parquet(
            f"{out}/empty_targets/target_table={row.target_table}"
        )
    return written.select("target_table", *cdc.ACCOUNTS_SCHEMA.fieldNames())


def change_batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and landing batch: raw rows, parsed changes, upserted and deleted keys."""
    return cdc.batch_metrics(_bronze(spark, folder))


def quarantine_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages set aside with a reason; the raw rows are written to a side table."""
    out = run_folder(spark, "quarantine")
    q = bronze_ops.quarantine(_bronze(spark, folder), routed_topic_targets(spark, folder))
    side = materialize(q, f"{out}/quarantine")
    return side.select("topic", "partition", "offset", "batch_id", "reason")


def _routed_base(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows of every routed target before its changes: only accounts has any."""
    return read_table(spark, folder, "accounts").select(F.lit(ACCOUNTS_TARGET).alias("target_table"), *cdc.ACCOUNTS_SCHEMA.fieldNames())


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Repair quarantined messages, write the corrected tables, and report each message's outcome.

    Messages that can't be repaired are written to a quarantine of their own.
    """
    out, routes = run_folder(spark, "quarantine_replay"), read_table(spark, folder, "topic_routes")
    messages = replay.repair_messages(_bronze(spark, folder), routes, replay.with_route(routes, *ARCHIVE_ROUTE))
    messages = materialize(messages, f"{out}/messages")
    write_table(replay.replayed_tables(_routed_base(spark, folder), messages), f"{out}/targets", partition_by=["target_table"])
    write_table(messages.where("remaining IS NOT NULL").select(*cdc.BRONZE_COLUMNS[:5], F.col("ts").alias("timestamp"), "batch_id", "remaining"), f"{out}/quarantine")
    return materialize(replay.replay_outcomes(messages), f"{out}/outcomes")


def target_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Every routed target table after its changes, with the fields that the source has begun to send."""
    widened = evolution.apply_with_new_fields(_routed_base(spark, folder), _bronze(spark, folder), routed_topic_targets(spark, folder))
    return materialize(widened, f"{run_folder(spark, 'schema_evolution')}/targets")


def change_chain_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Changes whose before-image doesn't match the change before: signs of lost or reordered messages."""
    return chains.chain_breaks(_bronze(spark, folder))


def replay_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Messages landed more than once, with copy and batch counts."""
    return bronze_ops.replay_audit(_bronze(spark, folder))


def batch_slice(spark: SparkSession, folder: str) -> DataFrame:
    """The accounts topic's rows of one landing batch."""
    return bronze_ops.read_bronze_batch(_bronze(spark, folder), ACCOUNTS_TOPIC, SLICE_BATCH_ID)


def apply_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Rows inserted, updated and deleted per tenant by applying the accounts change log."""
    before = read_table(spark, folder, "accounts")
    log = _bronze(spark, folder).where(F.col("topic") == ACCOUNTS_TOPIC)
    after = cdc.apply_changes(before, log, ["id"], deletes_win=True)
    return cdc.diff_tables(before, after, ["id"], "org_id")


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Messages more than an hour older than an earlier-offset message of their partition."""
    return bronze_ops.late_arrivals(_bronze(spark, folder))


def hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, the ten most often changed keys."""
    return bronze_ops.key_change_topk(_bronze(spark, folder), 10)


def distinct_keys_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct changed keys per topic and UTC day."""
    sketches = materialize(bronze_ops.key_sketches_daily(_bronze(spark, folder)), f"{run_folder(spark, 'key_sketches')}/daily")
    return bronze_ops.distinct_keys(sketches, ["topic", "day"])


def landing_delay_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and UTC day: messages and how long they waited to be landed."""
    return bronze_ops.landing_delays_daily(_bronze(spark, folder))


def topic_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """The topics that the routes subscribe to, and the landed topics without a route."""
    return subscriptions(read_table(spark, folder, "topic_routes"), _bronze(spark, folder))


def change_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """The fields that each landed update changed, with its description before and after."""
    return audit.changed_fields(_bronze(spark, folder))


def landed_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Next offset per topic partition as seen in the raw log."""
    return bronze_ops.high_watermarks(_bronze(spark, folder))


def topic_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Every known topic split into connector, schema and table."""
    topics = topic_names(
        _bronze(spark, folder),
        read_table(spark, folder, "offset_polls"),
        read_table(spark, folder, "ingestion_state"),
    )
    return split_topics(topics)


def topic_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Every known topic labelled with its target table, or unknown."""
    topics = topic_names(_bronze(spark, folder), read_table(spark, folder, "offset_polls"))
    return route_topics(topics, read_table(spark, folder, "topic_routes"))


def compact_raw_log(spark: SparkSession, folder: str) -> DataFrame:
    """Land the raw log partitioned by batch and topic, then replace it with fewer, larger files."""
    table = VersionedTable(spark, f"{run_folder(spark, 'compact')}/bronze")
    landed = table.replace(_bronze(spark, folder), partition_by=["batch_id", "topic"])
    return compact_table(table, landed, ["batch_id", "topic"]).select(*cdc.BRONZE_COLUMNS)


def field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Payload fields the target schema lacks, per topic."""
    return bronze_ops.payload_field_drift(_bronze(spark, folder), cdc.ACCOUNTS_SCHEMA.fieldNames())


def decode_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and typed field: present values and decode failures."""
    return bronze_ops.decode_failure_profile(_bronze(spark, folder))


def partition_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, how unevenly messages spread over partitions."""
    return bronze_ops.partition_skew(_bronze(spark, folder))


def tenant_activity_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant and UTC day: account changes, deletes and accounts touched."""
    return bronze_ops.tenant_change_activity_daily(_bronze(spark, folder), ACCOUNTS_TOPIC)
