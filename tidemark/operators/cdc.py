"""Change-data-capture: unwrap change envelopes, decode payloads and merge them
into current-state (type 1) tables.

The merge is expressed in closed form.  An upsert replaces every non-key
column and a delete removes the row, so a key's final state depends only on the
last landing batch that touched it (batch semantics) or on its last event
(event-order semantics).  One partially-aggregated ``groupBy`` per key therefore
replaces a sequence of per-batch merges: hot keys collapse map-side before the
shuffle, and only the winning change of each key is decoded.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.decode import decode_columns, decode_integral
from tidemark.operators.routing import join_routes

ACCOUNTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("org_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("active", T.BooleanType()),
        T.StructField("born", T.DateType()),
        T.StructField("updated", T.TimestampType()),
        T.StructField("description", T.StringType()),
    ]
)

# Payload fields holding base64-encoded UTF-8 text.
ENCODED_TEXT_COLUMNS = frozenset({"description"})

BRONZE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "batch_id"]
MESSAGE_ID = ["topic", "partition", "offset"]


def envelope_schema(payload_fields: Iterable[str]) -> T.StructType:
    """Envelope with every payload field read as raw text, decoded later by type."""
    payload = T.StructType([T.StructField(f, T.StringType()) for f in payload_fields])
    return T.StructType(
        [
            T.StructField("op", T.StringType()),
            T.StructField("before", payload),
            T.StructField("after", payload),
        ]
    )


def to_bronze(records: DataFrame, batch_id: int | Column) -> DataFrame:
    """Raw broker records to raw-log rows: key and value as text, stamped with the batch."""
    batch = batch_id if isinstance(batch_id, Column) else F.lit(batch_id)
    return records.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
        batch.cast("bigint").alias("batch_id"),
    )


def unwrap_envelope(
    bronze: DataFrame, schema: T.StructType = ACCOUNTS_SCHEMA, carry: list[str] | None = None
) -> DataFrame:
    """Parse each envelope once; keep rows with a non-NULL op.

    The payload is ``before`` for deletes and ``after`` otherwise, as a struct of
    raw texts.  Tombstones, non-object values and envelopes without an op give
    no row.  ``carry`` names extra input columns to pass through.
    """
    carry = carry or []
    env = F.from_json(F.col("value"), envelope_schema(schema.fieldNames()))
    return (
        bronze.select(
            *carry,
            "topic",
            "partition",
            "offset",
            "batch_id",
            F.col("timestamp").alias("ts"),
            env.alias("_env"),
        )
        .where(F.col("_env.op").isNotNull())
        .select(
            *carry,
            "topic",
            "partition",
            "offset",
            "batch_id",
            "ts",
            F.col("_env.op").alias("op"),
            F.when(F.col("_env.op") == "d", F.col("_env.before"))
            .otherwise(F.col("_env.after"))
            .alias("payload"),
        )
    )


def decode_changes(
    bronze: DataFrame,
    schema: T.StructType = ACCOUNTS_SCHEMA,
    text_columns: frozenset[str] = ENCODED_TEXT_COLUMNS,
) -> DataFrame:
    """One typed row per parsed change: message metadata, op and decoded payload fields."""
    changes = unwrap_envelope(bronze, schema)
    return changes.select(
        "topic", "partition", "offset", "batch_id", "ts", "op",
        *decode_columns(F.col("payload"), schema, text_columns),
    )


def keyed_changes(
    bronze: DataFrame,
    keys: list[str],
    schema: T.StructType = ACCOUNTS_SCHEMA,
    carry: list[str] | None = None,
) -> DataFrame:
    """Parsed changes with decoded key columns and the raw payload kept for later decoding."""
    carry = carry or []
    changes = unwrap_envelope(bronze, schema, carry)
    key_cols = [
        decode_integral(F.col("payload")[k]).try_cast(schema[k].dataType).alias(k)
        if isinstance(schema[k].dataType, T.IntegralType)
        else F.col("payload")[k].alias(k)
        for k in keys
    ]
    return changes.select(*carry, "topic", "partition", "offset", "batch_id", "ts", "op", "payload", *key_cols)


def null_key_filter(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def count_null_keys(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Number of parsed changes skipped because a key column is NULL."""
    return changes.where(~null_key_filter(keys)).agg(F.count(F.lit(1)).alias("null_key_changes"))


def first_landing(changes: DataFrame, group: list[str]) -> DataFrame:
    """One change per message (topic, partition, offset), assigned to its smallest batch.

    Re-landed copies from replays collapse here, so a replayed batch never moves
    a key's last change.
    """
    carried = [c for c in changes.columns if c not in set(MESSAGE_ID) | {"batch_id"} | set(group)]
    agg = changes.groupBy(*group, *MESSAGE_ID).agg(
        F.min_by(F.struct(*carried), F.col("batch_id")).alias("_row"),
        F.min("batch_id").alias("batch_id"),
    )
    return agg.select(*group, *MESSAGE_ID, "batch_id", "_row.*")


def decide_per_key(changes: DataFrame, group: list[str], deletes_win: bool) -> DataFrame:
    """The deciding change per key and whether it removes the key.

    ``deletes_win=True`` (batch semantics): the last batch touching the key
    decides; any delete in it removes the key, else its greatest change by
    (ts, partition, offset) sets the row.  ``deletes_win=False`` (event order):
    the greatest change by (ts, partition, offset) decides, batches ignored.
    """
    if deletes_win:
        order = F.struct("batch_id", "ts", "partition", "offset")
        agg = changes.groupBy(*group).agg(
            F.max("batch_id").alias("_last_batch"),
            F.max(F.when(F.col("op") == "d", F.col("batch_id"))).alias("_last_delete_batch"),
            F.max_by(F.col("payload"), order).alias("payload"),
        )
        removed = F.coalesce(F.col("_last_delete_batch") == F.col("_last_batch"), F.lit(False))
    else:
        order = F.struct("ts", "partition", "offset")
        agg = changes.groupBy(*group).agg(
            F.max_by(F.struct("op", "payload"), order).alias("_win"),
        ).select(*group, F.col("_win.op").alias("_op"), F.col("_win.payload").alias("payload"))
        removed = F.col("_op") == "d"
    return agg.select(*group, removed.alias("_removed"), "payload")


def merge_decided(
    target: DataFrame,
    decided: DataFrame,
    group: list[str],
    schema: T.StructType = ACCOUNTS_SCHEMA,
    text_columns: frozenset[str] = ENCODED_TEXT_COLUMNS,
) -> DataFrame:
    """Apply decided changes to ``target`` with one full outer join on the group keys.

    Matched keys take every decoded column of the change (NULLs included),
    unknown keys are inserted, removed keys vanish, untouched rows pass through.
    """
    value_fields = [f for f in schema.fields if f.name not in group]
    value_schema = T.StructType(value_fields)
    new = decided.select(
        *group,
        "_removed",
        F.lit(True).alias("_changed"),
        *[c.alias(f"_new_{f.name}") for c, f in zip(
            decode_columns(F.col("payload"), value_schema, text_columns), value_fields, strict=True
        )],
    )
    old = target.select(*group, *[F.col(f.name).alias(f"_old_{f.name}") for f in value_fields])
    joined = old.join(new, on=group, how="full_outer")
    changed = F.coalesce(F.col("_changed"), F.lit(False))
    return joined.where(~changed | ~F.col("_removed")).select(
        *group,
        *[
            F.when(changed, F.col(f"_new_{f.name}")).otherwise(F.col(f"_old_{f.name}")).alias(f.name)
            for f in value_fields
        ],
    )


def apply_changes(
    target: DataFrame,
    bronze: DataFrame,
    keys: list[str] | None = None,
    deletes_win: bool = True,
    schema: T.StructType = ACCOUNTS_SCHEMA,
    text_columns: frozenset[str] = ENCODED_TEXT_COLUMNS,
) -> DataFrame:
    """Current table + landed change log → new current table.

    ``deletes_win=True`` applies batches in ascending ``batch_id`` with deletes
    after upserts inside a batch; ``deletes_win=False`` lets the last event
    win regardless of batching.  Changes with a NULL key are skipped.
    """
    keys = keys or ["id"]
    changes = keyed_changes(bronze, keys, schema).where(null_key_filter(keys))
    changes = first_landing(changes, keys)
    decided = decide_per_key(changes, keys, deletes_win)
    merged = merge_decided(target, decided, keys, schema, text_columns)
    return merged.select(*schema.fieldNames())


def apply_routed(
    targets: DataFrame,
    bronze: DataFrame,
    routed_topics: DataFrame,
    keys: list[str] | None = None,
    schema: T.StructType = ACCOUNTS_SCHEMA,
    text_columns: frozenset[str] = ENCODED_TEXT_COLUMNS,
) -> DataFrame:
    """Apply each routed topic's changes to its own target in one job.

    ``targets`` holds the current rows of every target, tagged with
    ``target_table``; ``routed_topics`` maps topic → target_table (a small,
    configuration-sized table that is broadcast).  Unrouted topics are skipped.
    """
    keys = keys or ["id"]
    group = ["target_table", *keys]
    routed = join_routes(bronze, routed_topics.select("topic", "target_table"))
    changes = keyed_changes(routed, keys, schema, carry=["target_table"]).where(null_key_filter(keys))
    changes = first_landing(changes, group)
    decided = decide_per_key(changes, group, deletes_win=True)
    merged = merge_decided(targets, decided, group, schema, text_columns)
    return merged.select("target_table", *schema.fieldNames())


def batch_metrics(bronze: DataFrame, keys: list[str] | None = None, schema: T.StructType = ACCOUNTS_SCHEMA) -> DataFrame:
    """Per topic and landing batch: raw rows, parsed changes, distinct upserted and deleted keys."""
    keys = keys or ["id"]
    key = keys[0]
    env = F.from_json(F.col("value"), envelope_schema(schema.fieldNames()))
    op = env["op"]
    payload = F.when(op == "d", env["before"]).otherwise(env["after"])
    key_value = decode_integral(payload[key])
    rows = bronze.select(
        "topic", "batch_id", op.alias("op"), F.when(op.isNotNull(), key_value).alias("_k")
    )
    return rows.groupBy("topic", "batch_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count("op").alias("parsed_rows"),
        F.count_distinct(F.when(F.col("op") != "d", F.col("_k"))).alias("upsert_keys"),
        F.count_distinct(F.when(F.col("op") == "d", F.col("_k"))).alias("delete_keys"),
    )


def diff_tables(before: DataFrame, after: DataFrame, keys: list[str], group_col: str) -> DataFrame:
    """Rows inserted, updated and deleted between two versions of a keyed table.

    Rows are matched by ``keys``; a row is updated when any column differs
    (two NULLs are equal).  Counts are grouped by ``group_col`` of the new row,
    or of the old row for deletes.
    """
    values = [c for c in before.columns if c not in keys]
    old = before.select(*keys, F.lit(True).alias("_in_old"), *[F.col(c).alias(f"_o_{c}") for c in values])
    new = after.select(*keys, F.lit(True).alias("_in_new"), *[F.col(c).alias(f"_n_{c}") for c in values])
    joined = old.join(new, keys, "full_outer")
    differs = F.lit(False)
    for c in values:
        differs = differs | ~F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}"))
    kind = (
        F.when(F.col("_in_old").isNull(), F.lit("inserted"))
        .when(F.col("_in_new").isNull(), F.lit("deleted"))
        .when(differs, F.lit("updated"))
    )
    group = F.when(F.col("_in_new").isNull(), F.col(f"_o_{group_col}")).otherwise(F.col(f"_n_{group_col}"))
    return (
        joined.select(group.alias(group_col), kind.alias("change_kind"))
        .where(F.col("change_kind").isNotNull())
        .groupBy(group_col, "change_kind")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
