"""Snapshot planning jobs over a source-database catalog kept in the lake.

``source_tables`` and ``source_columns`` are the source database's catalog
(table sizes and column keys); the jobs turn them into sizes, split columns,
load strategies and a manifest, and audit the lake tables a load starts from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import record_copy, snapshot, table_copy
from tidemark.sources.lake import audit_tables, read_table, run_folder

# Lake tables checked before a load; the last one is expected to be missing.
AUDITED_TABLES = ["accounts", "change_records", "job_runs", "topic_routes", "ledger_archive"]
ACCOUNT_CHUNKS = 3


def _catalog(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "source_tables"), read_table(spark, folder, "source_columns")


def snapshot_table_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Size in MB of every source table, from byte counts or an estimate from rows."""
    tables, _ = _catalog(spark, folder)
    return snapshot.table_stats(tables)


def split_column_suggest(spark: SparkSession, folder: str) -> DataFrame:
    """The integer column each source table's parallel read splits on."""
    _, columns = _catalog(spark, folder)
    return snapshot.split_columns(columns)


def snapshot_load_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Strategy, read partitions and chunks for every source base table."""
    tables, columns = _catalog(spark, folder)
    return snapshot.load_plan(tables, columns).drop("table_type")


def snapshot_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Module, key, split column and target name for every keyed base table."""
    tables, columns = _catalog(spark, folder)
    return snapshot.manifest(tables, columns)


def source_size_by_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Per source schema: table counts, known size and tables per strategy."""
    tables, columns = _catalog(spark, folder)
    return snapshot.size_by_schema(tables, columns)


def chunk_key_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """The accounts key range cut into three chunks, with the rows of each."""
    return snapshot.chunk_ranges(read_table(spark, folder, "accounts"), "id", ACCOUNT_CHUNKS)


def source_key_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Key bounds and row counts of accounts (by id) and the change log (by offset)."""
    return snapshot.key_bounds(read_table(spark, folder, "accounts"), "accounts", "id").unionByName(
        snapshot.key_bounds(read_table(spark, folder, "change_records"), "change_records", "offset")
    )


def table_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Existence and row count of the lake tables a load or export starts from."""
    return audit_tables(spark, folder, AUDITED_TABLES)


def load_selector_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The tables that four kinds of selector take: all, one module, a list of tables, and none given."""
    manifest = snapshot_manifest(spark, folder)
    ends = manifest.agg(F.max("target_table").alias("last"), F.min("target_table").alias("first")).first()
    selectors = {"everything": " ALL ", "module": " Tmp ", "list": " , ".join((name or "").upper() for name in ends), "unset": ""}
    taken = [table_copy.select_tables(manifest, text).withColumn("selector", F.lit(name)) for name, text in selectors.items()]
    every = taken[0]
    for rows in taken[1:]:
        every = every.unionByName(rows)
    return every.select("selector", "source_schema", "source_table", "target_table")


def snapshot_load(spark: SparkSession, folder: str, selector: str = "all", lake: str | None = None) -> DataFrame:
    """Copy the selected tables of the source database, delivered as JSON records, into the lake.

    ``lake`` is the folder of the copies; a table copied there before is replaced
    once its new copy is complete.  Returns a row for each table with its outcome.
    """
    lake = lake or run_folder(spark, "snapshot_load")
    tables, columns = _catalog(spark, folder)
    wanted = table_copy.select_tables(snapshot.manifest(tables, columns), selector).select(
        F.col("source_schema").alias("table_schema"), F.col("source_table").alias("table_name"), "target_table"
    )
    plan = snapshot.load_plan(tables, columns).join(wanted, ["table_schema", "table_name"])
    return record_copy.copy_records(spark, plan, read_table(spark, folder, "source_rows"), columns, lake)
