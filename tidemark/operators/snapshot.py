"""Snapshot planning for source databases.

A source database is described by its catalog: one row per table
(``table_schema``, ``table_name``, ``table_type``, ``table_rows``,
``data_length``, ``index_length``) and one row per column (``column_name``,
``ordinal_position``, ``data_type``, ``is_nullable``, ``column_key``).  From
the catalog the planner picks, per base table,

* a size in megabytes (catalog byte counts, else rows times an assumed row
  size),
* an integer split column for a parallel range read, preferring keys,
* a strategy: one connection for small tables, a partitioned range read for
  large ones, and a sequence of key-range chunks for the largest.

Catalogs hold a few rows per table and column, so every step here is one
aggregate keyed by table; joins between the two catalogs are left to the
optimizer, which broadcasts a side only when its measured size is small."""

from __future__ import annotations


from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sizing constants of the snapshot strategy, in megabytes unless noted.
ASSUMED_ROW_BYTES = 10240  # row size assumed when the catalog has no byte counts
DIRECT_BELOW_MB = 500  # below this one connection reads the whole table
CHUNKED_FROM_MB = 102400  # from this size the table is copied in key-range chunks
PARTITION_MB = 200  # target size of one read partition
PARTITION_MULTIPLE = 16  # read partitions come in multiples of this, at least this many
CHUNK_MB = 51200  # size of one key-range chunk
CHUNK_PARTITIONS = 256  # read partitions per chunk

# Column types a range read can split on (compared case-blind).
INTEGER_TYPES = ["tinyint", "smallint", "mediumint", "int", "integer", "bigint"]

_TABLE = ["table_schema", "table_name"]


def table_stats(tables: DataFrame) -> DataFrame:
    """Size in MB per catalog table, with where the size came from.

    Byte counts give ``metadata``; a row count alone gives ``count_fallback``
    at :data:`ASSUMED_ROW_BYTES` per row; otherwise the size is unknown.
    Sizes are rounded to two decimals, exact halves to even.
    """
    have_bytes = F.col("data_length").isNotNull() & F.col("index_length").isNotNull()
    have_rows = F.col("table_rows").isNotNull()
    mb = float(1 << 20)
    size = (
        F.when(have_bytes, (F.col("data_length") + F.col("index_length")).cast("double") / mb)
        .when(have_rows, F.col("table_rows").cast("double") * ASSUMED_ROW_BYTES / mb)
    )
    source = F.when(have_bytes, "metadata").when(have_rows, "count_fallback").otherwise("unknown")
    return tables.select(*_TABLE, "table_type", F.bround(size, 2).alias("size_mb"), source.alias("size_source"))


def split_columns(columns: DataFrame) -> DataFrame:
    """The integer column each table's range read splits on, and its tier.

    Tier 1 is the table's only primary-key column; tier 2 a non-null unique
    column; tier 3 a non-null primary-key or indexed column.  The lowest tier
    wins, then the smallest ordinal position, then the column name.
    """
    qualifies = F.lower("data_type").isin(INTEGER_TYPES)
    key = F.col("column_key")
    not_null = F.col("is_nullable") == "NO"
    rank = F.struct(F.col("ordinal_position"), F.col("column_name"))
    lower_tier = (
        F.when(qualifies & not_null & (key == "UNI"), F.lit(2))
        .when(qualifies & not_null & key.isin("PRI", "MUL"), F.lit(3))
    )
    picked = columns.groupBy(*_TABLE).agg(
        F.count_if(key == "PRI").alias("_pri"),
        F.min(F.when((key == "PRI") & qualifies, rank)).alias("_only_pri"),
        F.min(F.when(lower_tier.isNotNull(), F.struct(lower_tier.alias("tier"), rank.alias("r")))).alias("_other"),
    )
    tier_one = (F.col("_pri") == 1) & F.col("_only_pri").isNotNull()
    return picked.select(
        *_TABLE,
        F.when(tier_one, F.col("_only_pri.column_name")).otherwise(F.col("_other.r.column_name")).alias("split_column"),
        F.when(tier_one, F.lit(1)).otherwise(F.col("_other.tier")).cast("int").alias("tier"),
    )


def _strategy(size: Column, split: Column) -> tuple[Column, Column, Column]:
    direct = split.isNull() | (size < DIRECT_BELOW_MB)
    unknown = size.isNull()
    chunked = size >= CHUNKED_FROM_MB
    wanted = F.greatest(F.lit(PARTITION_MULTIPLE), F.floor(size / PARTITION_MB))
    rounded = F.ceil(wanted / PARTITION_MULTIPLE) * PARTITION_MULTIPLE
    strategy = F.when(direct, "DIRECT").when(unknown, "PARTITIONED").when(chunked, "ROW_CHUNKED").otherwise("PARTITIONED")
    partitions = (
        F.when(direct, 1).when(unknown, PARTITION_MULTIPLE).when(chunked, CHUNK_PARTITIONS).otherwise(rounded)
    )
    chunks = F.when(direct | unknown | ~chunked, 1).otherwise(F.ceil(size / CHUNK_MB))
    return strategy, partitions.cast("int"), chunks.cast("int")


def load_plan(tables: DataFrame, columns: DataFrame, include_views: bool = False) -> DataFrame:
    """Strategy, read partitions and chunk count per base table.

    With ``include_views`` every catalog row is kept and views get a NULL
    strategy, which the per-schema summary uses.
    """
    stats = table_stats(tables)
    if not include_views:
        stats = stats.where(F.col("table_type") == "BASE TABLE")
    planned = stats.join(split_columns(columns), _TABLE, "left")
    strategy, partitions, chunks = _strategy(F.col("size_mb"), F.col("split_column"))
    base = F.col("table_type") == "BASE TABLE"
    return planned.select(
        *_TABLE,
        "table_type",
        "size_mb",
        "size_source",
        "split_column",
        F.when(base, strategy).alias("strategy"),
        F.when(base, partitions).alias("partitions"),
        F.when(base, chunks).alias("chunks"),
    )


def size_by_schema(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Per schema: base tables, views, known total MB, unknown sizes and tables per strategy."""
    plan = load_plan(tables, columns, include_views=True)
    base = F.col("table_type") == "BASE TABLE"
    return plan.groupBy("table_schema").agg(
        F.count_if(base).alias("base_tables"),
        F.count_if(F.col("table_type") == "VIEW").alias("views"),
        F.coalesce(F.sum(F.when(base, F.col("size_mb"))), F.lit(0.0)).alias("total_mb"),
        F.count_if(base & F.col("size_mb").isNull()).alias("unknown_size"),
        F.count_if(F.col("strategy") == "DIRECT").alias("direct"),
        F.count_if(F.col("strategy") == "PARTITIONED").alias("partitioned"),
        F.count_if(F.col("strategy") == "ROW_CHUNKED").alias("row_chunked"),
    )


def manifest(tables: DataFrame, columns: DataFrame, default_split: str = "id") -> DataFrame:
    """Module, key, split column and target name for every base table with a primary key."""
    keys = (
        columns.where(F.col("column_key") == "PRI")
        .groupBy(*_TABLE)
        .agg(F.array_sort(F.collect_list(F.struct("ordinal_position", "column_name"))).alias("_keys"))
    )
    name = F.lower(F.trim(F.col("table_name")))
    return (
        tables.where(F.col("table_type") == "BASE TABLE")
        .select(*_TABLE)
        .join(keys, _TABLE, "inner")
        .join(split_columns(columns), _TABLE, "left")
        .select(
            F.substring_index(name, "_", 1).alias("module"),
            F.col("table_schema").alias("source_schema"),
            F.col("table_name").alias("source_table"),
            F.array_join(F.transform("_keys", lambda k: k["column_name"]), ",").alias("primary_column"),
            F.coalesce(F.col("split_column"), F.lit(default_split)).alias("partition_column"),
            F.concat(F.lit("_historical_"), name).alias("target_table"),
        )
    )


def key_bounds(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Smallest and largest non-NULL ``column`` and the row count, as one row."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.min(column).cast("bigint").alias("lower"),
        F.max(column).cast("bigint").alias("upper"),
        F.count(F.lit(1)).alias("rows"),
    )


def chunk_bounds(lower: int, upper: int, chunks: int) -> list[tuple[int, int, int]]:
    """Consecutive ``(chunk, first, last)`` key ranges of equal width covering ``[lower, upper]``."""
    width = -((lower - upper - 1) // chunks)
    out = []
    for i in range(chunks):
        start = lower + i * width
        if start > upper:
            break
        out.append((i, start, min(start + width - 1, upper)))
    return out


CHUNK_SCHEMA = T.StructType(
    [
        T.StructField("chunk", T.IntegerType()),
        T.StructField("lower", T.LongType()),
        T.StructField("upper", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)


def chunk_ranges(df: DataFrame, column: str, chunks: int) -> DataFrame:
    """Cut ``column``'s key range into ``chunks`` ranges with the rows each holds.

    The two bounds come back to the driver as one aggregate row, as a range
    read's bounds do; rows per chunk are then one partial aggregate with at
    most ``chunks`` groups, joined to the chunk list so empty chunks show 0.
    """
    spark = df.sparkSession
    b = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if b is None or b["lo"] is None:
        return spark.createDataFrame([], CHUNK_SCHEMA)
    lo, hi = int(b["lo"]), int(b["hi"])
    ranges = chunk_bounds(lo, hi, chunks)
    width = ranges[0][2] - lo + 1
    listed = spark.createDataFrame([(c, a, z) for c, a, z in ranges], "chunk int, lower bigint, upper bigint")
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.call_function("div", F.col(column).cast("decimal(20,0)") - F.lit(Decimal(lo)), F.lit(Decimal(width))).cast("int").alias("chunk"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return listed.join(counts, "chunk", "left").select(
        "chunk", "lower", "upper", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )
