"""Tenant export jobs over a lake folder.

The export configuration lists each table with its strategy: the accounts
table carries the tenant column, the change log is tied to tenants through
account ids, and the routing table is shared reference data.  Exports write
under a fresh run folder of the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import logging
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import cdc, delivery, history, table_copy, tenants
from tidemark.sources import files, warehouse
from tidemark.sources.lake import materialize, read_table, run_folder, table_exists, write_table
from tidemark.sources.versions import VersionedTable

log = logging.getLogger(__name__)

TENANT = "org-00017"
ACCOUNTS_TOPIC = "lake.core.accounts"
#: The landing batch up to which the tenant's accounts had been exported before deltas were sent.
FIRST_EXPORTED_BATCH = 1781481600
TEXT_COLUMNS = ["org_id", "name", "description"]

EXPORT_TABLES = [
    tenants.ExportTable("accounts", "tenant_column"),
    tenants.ExportTable("change_records", "mapping", mapping_table="accounts", topic=ACCOUNTS_TOPIC),
    tenants.ExportTable("topic_routes", "shared"),
]


def _table_version(spark: SparkSession, folder: str, name: str) -> int | None:
    """A lake table's version: the newest modification time of its files, in microseconds."""
    row = read_table(spark, folder, name).agg(
        F.unix_micros(F.max("_metadata.file_modification_time")).alias("v")
    ).first()
    return None if row is None else row["v"]


def tenant_export_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The tenant's accounts rows, found by its tenant column."""
    return tenants.by_tenant_column(read_table(spark, folder, "accounts"), "org_id", TENANT)


def tenant_export_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The tenant's change-log rows, found through the account ids it owns."""
    return tenants.by_mapping(
        read_table(spark, folder, "change_records"), read_table(spark, folder, "accounts"), TENANT, ACCOUNTS_TOPIC
    )


def tenant_export_shared(spark: SparkSession, folder: str) -> DataFrame:
    """The routing table, whole, stamped with the tenant."""
    return tenants.shared(read_table(spark, folder, "topic_routes"), TENANT)


def tenant_column_detect(spark: SparkSession, folder: str) -> DataFrame:
    """The tenant column and export strategy of every source-catalog table."""
    return tenants.detect_tenant_columns(read_table(spark, folder, "source_columns"))


def tenant_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per tenant in accounts and in the accounts topic's distinct changes."""
    accounts = tenants.row_counts(read_table(spark, folder, "accounts")).select(
        F.lit("accounts").alias("table_name"), "org_id", "rows"
    )
    decoded = cdc.decode_changes(read_table(spark, folder, "change_records").where(F.col("topic") == ACCOUNTS_TOPIC))
    messages = decoded.groupBy(*cdc.MESSAGE_ID).agg(
        F.min_by(F.col("org_id"), F.struct("batch_id", F.col("org_id").isNull())).alias("org_id")
    )
    changes = tenants.row_counts(messages).select(F.lit("changes").alias("table_name"), "org_id", "rows")
    return accounts.unionByName(changes)


def active_account_count(spark: SparkSession, folder: str) -> DataFrame:
    """Active, inactive and unknown-state accounts per tenant."""
    return tenants.active_counts(read_table(spark, folder, "accounts"))


def clean_account_text(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts with control characters removed from their text columns."""
    return tenants.strip_control_characters(read_table(spark, folder, "accounts"), TEXT_COLUMNS)


def tenant_file_delivery(spark: SparkSession, folder: str, master_key: bytes | None = None) -> DataFrame:
    """Every tenant's accounts, delivered as files encrypted for that tenant, as the tenants read them back.

    The files' names, sizes and times are listed in a table beside the drop folder.
    Without a ``master_key`` from a secret store, a new one serves this run alone.
    """
    out = run_folder(spark, "file_delivery")
    accounts = read_table(spark, folder, "accounts").withColumn("recipient", F.col("org_id")).where("recipient IS NOT NULL")
    rows = tenants.strip_control_characters(accounts, TEXT_COLUMNS)
    keys = delivery.recipient_keys(rows.select("recipient").distinct(), master_key or secrets.token_bytes(32))
    delivery.deliver(rows, keys, f"{out}/drop")
    write_table(files.file_inventory(spark, f"{out}/drop", "*.txt"), f"{out}/delivered")
    return delivery.open_delivery(spark, f"{out}/drop", keys, cdc.ACCOUNTS_SCHEMA)


def _leak_checks(spark: SparkSession, folder: str, dest: str, written: set[str]) -> DataFrame:
    """Leak counts of every ``written`` table that holds tenants' own rows."""
    schema = tenants.tenant_schema(TENANT)
    owners = read_table(spark, folder, "accounts").select(F.col("id").alias("_key"), F.col("org_id").alias("_owner"))
    owned = {
        "accounts": (tenant_export_accounts, lambda df: F.col("id")),
        "change_records": (tenant_export_changes, lambda df: tenants.change_key(F.col("value"))),
    }
    checks = spark.createDataFrame([], "table_name string, expected bigint, exported bigint, foreign bigint")
    for name, (expected, key_of) in owned.items():
        if name in written:
            exported = spark.read.parquet(f"{dest}/{schema}/{name.upper()}")
            checks = checks.unionByName(tenants.leak_check(exported, owners, TENANT, name, expected(spark, folder), key_of))
    return checks


def _record_versions(spark: SparkSession, ledger: str, exported: DataFrame) -> None:
    """Append the versions that are new or have changed to the ledger at ``ledger``."""
    if table_exists(spark, ledger):
        known = tenants.current_ledger(spark.read.parquet(ledger))
    else:
        known = spark.createDataFrame([], tenants.LEDGER_SCHEMA)
    entries = tenants.ledger_update(known, exported, dt.datetime.now(dt.UTC).replace(tzinfo=None))
    write_table(entries.where(F.col("action") != "unchanged").drop("action"), ledger, mode="append")


def tenant_export(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Export the tenant's slice of every configured table, check for leaks and record versions.

    The run fails when a written destination holds another tenant's rows; no
    version is recorded then.  ``ledger`` is the path of the version ledger that
    exports share; without one the run starts its own.
    """
    dest = run_folder(spark, "tenant_export")
    summary, exported = tenants.export_tenant(
        spark,
        EXPORT_TABLES,
        lambda name: read_table(spark, folder, name),
        TENANT,
        dest,
        version_of=lambda name: _table_version(spark, folder, name),
    )
    written = {r["table_name"] for r in summary.where(F.col("status") == "success").select("table_name").collect()}
    tenants.assert_no_leaks(_leak_checks(spark, folder, dest, written))
    _record_versions(spark, ledger or f"{dest}/_version_ledger", exported)
    return summary.select("table_name", "dest_table", "strategy", "rows", "status")


def tenant_leak_check(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tenant's accounts and change-log slices, then count expected, exported and foreign rows."""
    dest = run_folder(spark, "tenant_leak_check")
    tenants.export_tenant(spark, EXPORT_TABLES[:2], lambda name: read_table(spark, folder, name), TENANT, dest)
    check = _leak_checks(spark, folder, dest, {"accounts", "change_records"})
    tenants.assert_no_leaks(check)
    return check


def version_ledger_update(spark: SparkSession, folder: str) -> DataFrame:
    """Merge per-tenant versions of the accounts table into the ledger of the previous load.

    A tenant's version is the newest landing batch whose changes touched its
    accounts.  The previous ledger holds the versions before the last batch;
    merging the current versions inserts tenants first seen in the last batch
    and updates those it changed.  The new ledger is stored.
    """
    decoded = cdc.decode_changes(read_table(spark, folder, "change_records").where(F.col("topic") == ACCOUNTS_TOPIC))
    last = decoded.agg(F.max("batch_id").alias("b")).first()["b"]
    per_tenant = decoded.groupBy("org_id").agg(
        F.max("batch_id").alias("version"),
        F.max(F.when(F.col("batch_id") < F.lit(last), F.col("batch_id"))).alias("previous"),
    ).select(F.lit("accounts").alias("table_name"), "org_id", "version", "previous")
    previous = per_tenant.where(F.col("previous").isNotNull()).select(
        "table_name", "org_id", F.col("previous").alias("version"), F.lit(None).cast("timestamp").alias("recorded_at")
    )
    at = dt.datetime(2026, 7, 1)
    ledger = tenants.ledger_update(previous, per_tenant.select("table_name", "org_id", "version"), at)
    return materialize(ledger, f"{run_folder(spark, 'version_ledger')}/ledger")


def tenant_export_delta(spark: SparkSession, folder: str, deltas: str | None = None) -> DataFrame:
    """The tenant's accounts that changed since the last export, as upserts and deletes.

    ``deltas`` is the folder that a tenant's deltas share.  It keeps the newest delta
    and the last batch it covers, from which the next one goes on.
    """
    table = VersionedTable(spark, deltas or f"{run_folder(spark, 'tenant_delta')}/accounts")
    latest = table.latest()
    log = read_table(spark, folder, "change_records").where(F.col("topic") == ACCOUNTS_TOPIC)
    since = latest["note"] if latest else FIRST_EXPORTED_BATCH
    upto = log.agg(F.max("batch_id")).first()[0] or since
    changes = history.slice_changes(read_table(spark, folder, "accounts"), log.where(F.col("batch_id") <= upto), since, lambda row: row["org_id"] == TENANT)
    return table.replace(changes, note=max(since, upto))


def tenant_export_warehouse(spark: SparkSession, folder: str, schema: str, ledger: str | None = None, selector: str = "all") -> DataFrame:
    """Load the tenant's slices into the warehouse tables of ``schema``, and count them there.

    Existing tables are emptied and loaded, missing ones created.  A slice is written
    to shared storage first; if that fails, the table keeps its old rows and the
    others go on.  ``selector`` takes tables as a snapshot load's does.
    """
    stage = run_folder(spark, "tenant_warehouse")
    tables = [t for t in EXPORT_TABLES if table_copy.takes(selector, t.table_name.partition("_")[0], t.table_name)]
    if not tables:
        raise ValueError("the selector takes no table")
    report, versions = [], []
    for table in tables:
        name = table.table_name.upper()
        target, created, before, status = f"{schema}.{name}", False, None, "success"
        try:
            version = _table_version(spark, folder, table.table_name)
            rows = materialize(tenants.slice_table(table, lambda source: read_table(spark, folder, source), TENANT), f"{stage}/{name}")
            loaded = warehouse.reload_table(rows, target)
            created, before = loaded.created, loaded.rows_before
            versions.append((table.table_name, TENANT, version))
        except Exception:  # one table's failure must not stop the others
            log.exception("%s was not exported", name)
            status = "failed"
        after, foreign = 0, 0
        if spark.catalog.tableExists(target):
            after, foreign = spark.table(target).agg(F.count(F.lit(1)), F.count_if(~F.col(table.tenant_column).eqNullSafe(TENANT))).first()
        report.append((name, created, after if before is None else before, after, foreign, status))
    _record_versions(spark, ledger or f"{stage}/_version_ledger", spark.createDataFrame(versions, "table_name string, org_id string, version bigint"))
    return spark.createDataFrame(report, "dest_table string, created boolean, rows_before bigint, rows_after bigint, foreign_rows bigint, status string")
