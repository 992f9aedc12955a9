"""What each landed update changed, field by field."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.decode import decode_columns
from tidemark.functions.sql import register_decoders
from tidemark.operators import cdc


def changed_fields(log: DataFrame, schema: T.StructType = cdc.ACCOUNTS_SCHEMA) -> DataFrame:
    """One row per update that changed a field of ``schema``.

    Values are compared after decoding, so one value in two encodings is no change,
    and NULL equals NULL.  An update that landed several times counts once, by its
    first landing.  Returns the message's place and time, its ``id``, the sorted
    names of the ``changed_fields``, and the description before and after.
    """
    register_decoders(log.sparkSession)
    env = F.from_json("value", cdc.envelope_schema(schema.fieldNames()))
    updates = (
        log.select(*cdc.MESSAGE_ID, "batch_id", F.col("timestamp").alias("ts"), env.alias("e"))
        .where("e.op = 'u' AND e.before IS NOT NULL AND e.after IS NOT NULL")
        .select(*cdc.MESSAGE_ID, "batch_id", "ts", "e.before", "e.after")
    )
    both = cdc.first_landing(updates, []).select(
        *cdc.MESSAGE_ID, "ts",
        *(F.struct(*decode_columns(F.col(side), schema, cdc.ENCODED_TEXT_COLUMNS)).alias(f"{side}_values") for side in ("before", "after")),
        F.expr("decode_text(before.description)").alias("old_description"), F.expr("decode_text(after.description)").alias("new_description"),
    )
    names = sorted(schema.fieldNames())
    changed = F.array_compact(F.array(*(F.when(~F.col(f"before_values.{n}").eqNullSafe(F.col(f"after_values.{n}")), F.lit(n)) for n in names)))
    return both.select(
        *cdc.MESSAGE_ID, "ts", F.col("after_values.id").alias("id"), changed.alias("changed_fields"), "old_description", "new_description"
    ).where(F.size("changed_fields") > 0)
