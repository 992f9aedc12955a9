"""Topic routing: which current-state table each change topic feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.topics import parse_topic, topic_part

UNKNOWN_TARGET = "unknown"

#: The connector that publishes each source schema; any other schema has the default one.
CONNECTORS = {"entity-registry": "ereg", "ledgerx": "lgx"}
DEFAULT_CONNECTOR = "lake"


def effective_routes(routes: DataFrame) -> DataFrame:
    """One route per (schema_name, table_name): the row with the highest config_order.

    Later configuration wins; verbatim repeats are harmless.  The target table
    is ``<target_table_prefix>_<table_name>``.
    """
    best = routes.groupBy("schema_name", "table_name").agg(
        F.max_by("target_table_prefix", "config_order").alias("target_table_prefix")
    )
    return best.select(
        "schema_name",
        "table_name",
        F.concat_ws("_", "target_table_prefix", "table_name").alias("target_table"),
    )


def topic_names(*frames: DataFrame) -> DataFrame:
    """Distinct non-NULL topic names found in any of ``frames``."""
    out = None
    for df in frames:
        t = df.select("topic").where(F.col("topic").isNotNull()).distinct()
        out = t if out is None else out.unionByName(t)
    return out.distinct()


def split_topics(topics: DataFrame) -> DataFrame:
    """Topic → connector, schema_name, table_name (all NULL unless exactly three parts)."""
    return topics.select("topic", *parse_topic("topic"))


def route_topics(topics: DataFrame, routes: DataFrame, keep_unknown: bool = True) -> DataFrame:
    """Label topics with their target table, or ``unknown`` when no route applies.

    With ``keep_unknown=False`` unrouted topics are dropped instead.
    """
    eff = effective_routes(routes)
    keyed = topics.select(
        "topic",
        topic_part("topic", 2).alias("_schema"),
        topic_part("topic", 3).alias("_table"),
    )
    joined = keyed.join(
        eff,
        (F.col("_schema") == eff["schema_name"]) & (F.col("_table") == eff["table_name"]),
        "left" if keep_unknown else "inner",
    )
    return joined.select(
        "topic", F.coalesce(eff["target_table"], F.lit(UNKNOWN_TARGET)).alias("target_table")
    )


def join_routes(messages: DataFrame, routed_topics: DataFrame, how: str = "inner") -> DataFrame:
    """``messages`` with the columns that ``routed_topics`` has for their topic.

    The routes, a row per topic, go to the messages.  Dealing messages out by topic
    would put all of a busy topic into one task.
    """
    return messages.join(F.broadcast(routed_topics), "topic", how)


def subscriptions(routes: DataFrame, log: DataFrame) -> DataFrame:
    """Every topic that a route gives or that has landed, with its target table and messages.

    ``status`` is ``active`` for a routed topic with messages, ``silent`` for one
    without, and ``unrouted`` for a landed topic that no route gives.  A route
    without a schema or table name is an error.
    """
    nameless = F.coalesce(F.trim("schema_name"), F.lit("")) == ""
    nameless = nameless | (F.coalesce(F.trim("table_name"), F.lit("")) == "")
    if bad := routes.where(nameless).head(1):
        raise ValueError(f"a route needs a schema and a table name: {bad[0].asDict()}")
    connector = F.lit(DEFAULT_CONNECTOR)
    for schema, name in CONNECTORS.items():
        connector = F.when(F.col("schema_name") == schema, name).otherwise(connector)
    target = F.concat_ws("_", "target_table_prefix", "table_name")
    wanted = (
        routes.groupBy(F.concat_ws(".", connector, "schema_name", "table_name").alias("topic"))
        .agg(F.max(F.struct("config_order", target.alias("target_table")))["target_table"].alias("target_table"), F.lit(True).alias("subscribe"))
    )
    landed = log.select("topic", "partition", "offset").distinct().groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))
    status = F.when(F.col("subscribe").isNull(), "unrouted").when(F.col("messages").isNull(), "silent").otherwise("active")
    return wanted.join(landed, "topic", "full_outer").select(
        "topic", F.coalesce("subscribe", F.lit(False)).alias("subscribe"), "target_table", F.coalesce("messages", F.lit(0)).alias("messages"), status.alias("status")
    )
