"""Gaps in the chain of changes: updates whose before-image isn't what the last change left."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.decode import decode_columns
from tidemark.operators import cdc


def chain_breaks(log: DataFrame, key: str = "id", schema: T.StructType = cdc.ACCOUNTS_SCHEMA) -> DataFrame:
    """Changes that don't follow from the change before them of the same topic and key.

    ``reason`` says what seems to be missing between the two: ``lost_insert``,
    ``lost_delete`` or ``lost_update``; the last one lists the ``fields`` whose
    decoded values differ.  Copies of a message count once, snapshot reads
    (``op`` r) start anew, and a value missing on either side is no difference.

    A key's changes are compared day by day.  The first change of a day meets the
    last one of an earlier day, so a key that changes all the time doesn't end in
    a single task.
    """
    env = F.from_json("value", cdc.envelope_schema(schema.fieldNames()))
    images = log.select("topic", "partition", "offset", "batch_id", "timestamp", "value").withColumn("_images", env)
    changes = cdc.keyed_changes(images, [key], schema, carry=["_images"]).where(F.col(key).isNotNull())
    changes = cdc.first_landing(changes.select(*cdc.MESSAGE_ID, "batch_id", "ts", key, "op", "_images.before", "_images.after"), [])
    changes = changes.withColumn("_day", F.floor(F.unix_seconds("ts") / 86400))

    order, state = ["ts", "partition", "offset"], F.struct("partition", "offset", "op", "after")
    last = changes.groupBy("topic", key, "_day").agg(F.max_by(state, F.struct(*order)).alias("_last"))
    days = Window.partitionBy("topic", key).orderBy("_day")
    earlier = last.select("topic", key, "_day", F.lag("_last").over(days).alias("_earlier"))
    same_day = Window.partitionBy("topic", key, "_day").orderBy(*order)
    both = changes.withColumn("_same_day", F.lag(state).over(same_day)).join(earlier, ["topic", key, "_day"])
    both = both.withColumn("previous", F.coalesce("_same_day", "_earlier")).where("previous IS NOT NULL AND op <> 'r'")

    def values(image: str) -> list:
        columns = decode_columns(F.col(image), schema, cdc.ENCODED_TEXT_COLUMNS)
        return [F.unix_seconds(c) if isinstance(f.dataType, T.TimestampType) else c for c, f in zip(columns, schema.fields)]

    differs = {name: a != b for name, a, b in zip(schema.fieldNames(), values("previous.after"), values("before"))}
    fields = F.array_compact(F.array(*(F.when(differs[name], F.lit(name)) for name in sorted(differs))))
    deleted, known = F.col("previous.op") == "d", F.col("before").isNotNull()
    reason = (
        F.when(deleted & known, "lost_insert").when(~deleted & ~known, "lost_delete").when(~deleted & (F.size("fields") > 0), "lost_update")
    )
    return (
        both.withColumn("fields", fields).withColumn("reason", reason).where("reason IS NOT NULL")
        .select(
            *cdc.MESSAGE_ID, key, "ts", F.col("previous.partition").alias("previous_partition"), F.col("previous.offset").alias("previous_offset"),
            "reason", F.when(F.col("reason") == "lost_update", F.col("fields")).otherwise(F.array().cast("array<string>")).alias("fields"),
        )
    )
