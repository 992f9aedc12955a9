"""Per-tenant exports: slice each configured table to one tenant and check the result.

Three strategies cover the tables of a multi-tenant lake:

* ``tenant_column`` -- the table carries the tenant id itself; the slice is a
  filter that Parquet can push down to the scan.
* ``mapping`` -- the table has no tenant column; its rows are tied to a tenant
  through the keys of a mapping table (the change log through account ids).
  The slice is a left-semi join on the key, which shuffles both sides by key
  and never materializes the tenant's key list on the driver.
* ``shared`` -- a reference table every tenant receives whole, stamped with
  the tenant id.

A table without a strategy is an error: an export never falls back to all
rows.  Every written slice is checked afterwards against its source, and a run
whose destination holds a row of another tenant fails.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.decode import decode_integral
from tidemark.operators.cdc import envelope_schema

# Tenant column names looked for in a source table, in order of preference (exact, case-sensitive).
TENANT_COLUMN_CANDIDATES = ["org_id", "ORG_ID", "tenant_org_id", "TENANT_ORG_ID"]

STRATEGIES = ("tenant_column", "mapping", "shared")

# Characters a strict destination rejects: C0 controls, DEL and C1 controls.
CONTROL_CHARACTERS = "[\\x00-\\x1F\\x7F-\\x9F]"


def detect_tenant_columns(columns: DataFrame) -> DataFrame:
    """Per catalog table: the first tenant column candidate it has, and the export strategy."""
    rank = F.array_position(F.array(*[F.lit(c) for c in TENANT_COLUMN_CANDIDATES]), F.col("column_name"))
    found = columns.groupBy("table_schema", "table_name").agg(F.min(F.when(rank > 0, rank)).alias("_rank"))
    candidates = F.array(*[F.lit(c) for c in TENANT_COLUMN_CANDIDATES])
    tenant_column = F.when(F.col("_rank").isNotNull(), F.element_at(candidates, F.col("_rank").cast("int")))
    return found.select(
        "table_schema",
        "table_name",
        tenant_column.alias("tenant_column"),
        F.when(tenant_column.isNotNull(), "tenant_column").otherwise("mapping").alias("strategy"),
    )


def by_tenant_column(df: DataFrame, column: str, tenant: str) -> DataFrame:
    """Rows whose tenant column equals ``tenant`` exactly; NULL never matches."""
    return df.where(F.col(column) == F.lit(tenant))


def change_key(value: Column, key: str = "id") -> Column:
    """The integral key of a change envelope's payload (``before`` for deletes), else NULL."""
    env = F.from_json(value, envelope_schema([key]))
    payload = F.when(env["op"] == "d", env["before"]).otherwise(env["after"])
    return F.when(env["op"].isNotNull(), decode_integral(payload[key]))


def tenant_keys(mapping: DataFrame, tenant: str, key: str = "id", column: str = "org_id") -> DataFrame:
    """Distinct keys of ``mapping`` rows that belong to ``tenant``."""
    return by_tenant_column(mapping, column, tenant).select(key).where(F.col(key).isNotNull()).distinct()


def by_mapping(
    changes: DataFrame,
    mapping: DataFrame,
    tenant: str,
    topic: str,
    key: str = "id",
    column: str = "org_id",
) -> DataFrame:
    """Change-log rows of ``topic`` whose decoded key is one of the tenant's keys, stamped with the tenant.

    Copies are kept; rows without a decodable key are not exported.
    """
    keys = tenant_keys(mapping, tenant, key, column).withColumnRenamed(key, "_key")
    scoped = changes.where(F.col("topic") == topic).withColumn("_key", change_key(F.col("value"), key))
    return (
        scoped.where(F.col("_key").isNotNull())
        .join(keys, "_key", "left_semi")
        .drop("_key")
        .withColumn(column, F.lit(tenant))
    )


def shared(df: DataFrame, tenant: str, column: str = "org_id") -> DataFrame:
    """A whole reference table stamped with ``tenant`` (replacing any tenant column)."""
    return df.drop(column).withColumn(column, F.lit(tenant))


def row_counts(df: DataFrame, column: str = "org_id") -> DataFrame:
    """Rows per tenant value (NULL its own group), one partial aggregate."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def active_counts(accounts: DataFrame) -> DataFrame:
    """Per tenant: active, inactive and unknown-state rows."""
    a = F.col("active")
    return accounts.groupBy("org_id").agg(
        F.count_if(a).alias("active_rows"),
        F.count_if(~a).alias("inactive_rows"),
        F.count_if(a.isNull()).alias("unknown_rows"),
    )


def strip_control_characters(df: DataFrame, columns: list[str]) -> DataFrame:
    """Remove C0/C1 control characters and DEL from the given text columns; NULL stays NULL."""
    return df.withColumns({c: F.regexp_replace(F.col(c), CONTROL_CHARACTERS, "") for c in columns})


# ------------------------------------------------------------------ ledger

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("org_id", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)


def current_ledger(entries: DataFrame) -> DataFrame:
    """Newest version entry per (table_name, org_id) of an append-only ledger."""
    return entries.groupBy("table_name", "org_id").agg(
        F.max_by(F.struct("version", "recorded_at"), F.struct("recorded_at", "version")).alias("_v")
    ).select("table_name", "org_id", F.col("_v.version").alias("version"), F.col("_v.recorded_at").alias("recorded_at"))


def ledger_update(current: DataFrame, exported: DataFrame, at: dt.datetime) -> DataFrame:
    """Merge exported versions into the current ledger.

    ``exported`` holds ``(table_name, org_id, version)``.  New pairs are
    inserted, pairs whose version changed are updated, others stay as they
    are.  Returns the new ledger with the ``action`` taken per pair; the rows
    with action ``insert`` or ``update`` are the ones to append to a stored
    ledger.
    """
    pair = ["table_name", "org_id"]
    new = exported.select(*[F.col(c).alias(f"_n_{c}") for c in pair], F.col("version").alias("_new"))
    # Tenant ids may be NULL; pairs match null-safely.
    same = F.col("table_name").eqNullSafe(F.col("_n_table_name")) & F.col("org_id").eqNullSafe(F.col("_n_org_id"))
    merged = current.join(new, same, "full_outer").select(
        *[F.coalesce(F.col(c), F.col(f"_n_{c}")).alias(c) for c in pair], "version", "recorded_at", "_new"
    )
    action = (
        F.when(F.col("_new").isNull(), "unchanged")
        .when(F.col("version").isNull(), "insert")
        .when(F.col("version") != F.col("_new"), "update")
        .otherwise("unchanged")
    )
    changed = action.isin("insert", "update")
    return merged.select(
        *pair,
        F.when(changed, F.col("_new")).otherwise(F.col("version")).alias("version"),
        F.when(changed, F.lit(at)).otherwise(F.col("recorded_at")).cast("timestamp").alias("recorded_at"),
        action.alias("action"),
    )


# ------------------------------------------------------------------ export


@dataclass(frozen=True)
class ExportTable:
    """One configured table of a tenant export."""

    table_name: str
    strategy: str
    tenant_column: str = "org_id"
    mapping_table: str | None = None
    topic: str | None = None
    key: str = "id"


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("dest_table", T.StringType()),
        T.StructField("strategy", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def tenant_schema(tenant: str) -> str:
    """Warehouse schema name of a tenant: its id upper-cased, non-alphanumerics as underscores."""
    return "".join(ch if ch.isalnum() else "_" for ch in tenant).upper()


def slice_table(table: ExportTable, read: Callable[[str], DataFrame], tenant: str) -> DataFrame:
    """The tenant's slice of one configured table; an unknown strategy, or a mapping without the tenant's keys, is an error."""
    if table.strategy == "tenant_column":
        return by_tenant_column(read(table.table_name), table.tenant_column, tenant)
    if table.strategy == "mapping":
        if not table.mapping_table or not table.topic:
            raise ValueError(f"{table.table_name}: mapping export needs a mapping table and a topic")
        if tenant_keys(read(table.mapping_table), tenant, table.key, table.tenant_column).isEmpty():
            raise ValueError(f"{table.table_name}: {table.mapping_table} has no keys of {tenant}")
        return by_mapping(read(table.table_name), read(table.mapping_table), tenant, table.topic, table.key, table.tenant_column)
    if table.strategy == "shared":
        return shared(read(table.table_name), tenant, table.tenant_column)
    raise ValueError(f"{table.table_name}: no export strategy {table.strategy!r}")


def export_tenant(
    spark: SparkSession,
    tables: list[ExportTable],
    read: Callable[[str], DataFrame],
    tenant: str,
    dest_root: str,
    version_of: Callable[[str], int | None] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write the tenant's slice of every configured table and summarize the run.

    Each slice goes to ``<dest_root>/<tenant schema>/<TABLE>``; writing in
    overwrite mode creates a missing destination and truncates an existing
    one.  The written row count is read back from the destination.  A table
    that fails is recorded and the others continue.  Returns the summary and
    the exported versions ``(table_name, org_id, version)`` of the tables
    that succeeded.
    """
    summary = []
    versions = []
    schema = tenant_schema(tenant)
    for table in tables:
        dest = table.table_name.upper()
        try:
            path = f"{dest_root.rstrip('/')}/{schema}/{dest}"
            # Read first: a change during the export then shows as a new version next time.
            version = version_of(table.table_name) if version_of else None
            slice_table(table, read, tenant).write.mode("overwrite").parquet(path)
            rows = spark.read.parquet(path).count()
            summary.append((table.table_name, dest, table.strategy, rows, "success", None))
            versions.append((table.table_name, tenant, version))
        except Exception as exc:  # one table's failure must not stop the others
            summary.append((table.table_name, dest, table.strategy, None, "failed", str(exc)))
    exported = spark.createDataFrame(versions, "table_name string, org_id string, version bigint")
    return spark.createDataFrame(summary, SUMMARY_SCHEMA), exported


def leak_check(
    exported: DataFrame,
    source_keys: DataFrame,
    tenant: str,
    table_name: str,
    expected: DataFrame,
    key_of: Callable[[DataFrame], Column],
) -> DataFrame:
    """Expected, exported and foreign row counts of one written slice.

    ``source_keys`` maps each key to its owning tenant (``_key``, ``_owner``);
    an exported row is foreign when its key's owner is another tenant or no
    source row owns it.
    """
    owners = source_keys.where(F.col("_owner") == F.lit(tenant)).select("_key").distinct().withColumn("_own", F.lit(True))
    written = exported.select(key_of(exported).alias("_key")).join(owners, "_key", "left")
    sides = written.select(F.lit(True).alias("_written"), "_own").unionByName(
        expected.select(F.lit(False).alias("_written"), F.lit(None).cast("boolean").alias("_own"))
    )
    return sides.agg(
        F.lit(table_name).alias("table_name"),
        F.count_if(~F.col("_written")).alias("expected"),
        F.count_if(F.col("_written")).alias("exported"),
        F.count_if(F.col("_written") & F.col("_own").isNull()).alias("foreign"),
    )


def assert_no_leaks(check: DataFrame) -> None:
    """Fail the export run when a destination holds rows of another tenant or misses rows."""
    bad = check.where((F.col("foreign") > 0) | (F.col("exported") != F.col("expected"))).collect()
    if bad:
        raise RuntimeError(f"tenant export check failed: {[r.asDict() for r in bad]}")
