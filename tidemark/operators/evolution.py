"""Take new payload fields into the current tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import cdc
from tidemark.operators.bronze import payload_field_drift
from tidemark.operators.routing import join_routes

NEW_FIELDS = T.StructField("new_fields", T.MapType(T.StringType(), T.StringType()))


def apply_with_new_fields(
    targets: DataFrame, log: DataFrame, routed_topics: DataFrame, key: str = "id", schema: T.StructType = cdc.ACCOUNTS_SCHEMA
) -> DataFrame:
    """Apply the routed topics' changes, keeping payload fields that ``schema`` lacks.

    The result has the columns of ``targets`` and a map ``new_fields`` with an entry
    for each field that the source has begun to send to that target: its text as sent
    by the change that set the row, or NULL.  A map keeps names apart that differ only
    in case.  ``targets`` may be an earlier result; its new fields stay.
    """
    if NEW_FIELDS.name not in targets.columns:
        targets = targets.withColumn(NEW_FIELDS.name, F.lit(None).cast(NEW_FIELDS.dataType))
    drifted = join_routes(payload_field_drift(log, schema.fieldNames()), routed_topics).select("target_table", "field")
    earlier = targets.select("target_table", F.explode(F.map_keys(NEW_FIELDS.name)).alias("field"))
    names = drifted.unionByName(earlier).groupBy("target_table").agg(F.sort_array(F.collect_set("field")).alias("_names"))

    group, wide = ["target_table", key], T.StructType([*schema.fields, NEW_FIELDS])
    sent = F.from_json("value", T.StructType([T.StructField("after", NEW_FIELDS.dataType)]))["after"]
    more = F.map_filter(sent, lambda name, _: ~name.isin(schema.fieldNames()))
    routed = join_routes(log, routed_topics.select("topic", "target_table")).withColumn("_more", more)
    changes = cdc.keyed_changes(routed, [key], schema, carry=["target_table", "_more"]).where(F.col(key).isNotNull())
    changes = changes.withColumn("payload", F.col("payload").withField(NEW_FIELDS.name, F.col("_more"))).drop("_more")
    decided = cdc.decide_per_key(cdc.first_landing(changes, group), group, deletes_win=True)
    merged = cdc.merge_decided(targets, decided, group, wide).join(F.broadcast(names), "target_table", "left")  # a row per target
    names_here = F.coalesce("_names", F.array().cast("array<string>"))
    values = F.transform(names_here, lambda name: F.try_element_at(NEW_FIELDS.name, name))
    return merged.select("target_table", *schema.fieldNames(), F.map_from_arrays(names_here, values).alias(NEW_FIELDS.name))
