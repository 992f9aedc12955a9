"""Lake tables: reading, writing, creating and auditing.

Tables are Parquet folders.  Jobs that need scratch space (checkpoints,
intermediate state, written results) take it from the cluster's shared
checkpoint folder, ``spark.checkpoint.dir``, so every path is visible to every
executor and survives the loss of one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read lake table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    On a local session without one, a fresh folder is made and set; on a
    cluster the setting is required, since a machine-local folder would not be
    visible to the executors.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder for this job")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tidemark/{job}/{uuid.uuid4().hex}"


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    max_records_per_file: int | None = None,
) -> None:
    """Write ``df`` as Parquet at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def create_if_absent(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty table with ``schema`` unless one already exists at ``path``."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting its lineage."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the same run has made."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def task_file_system(spark: SparkSession, path: str) -> tuple[FileSystem, str]:
    """The file system of ``path`` for tasks that write files themselves, and the path in it.

    Raises ``ValueError`` for one that only Spark can open.
    """
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    qualified = target.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(target)
    return FileSystem.from_uri(qualified.toUri().toString())


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table exists at ``path``; any other failure to read it is raised."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def audit_tables(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Existence and row count of each requested table under ``folder``.

    The counts are one aggregate job per present table, unioned into a single
    result; absent tables give ``present = false`` and NULL rows.
    """
    schema = "table_name string, present boolean, rows bigint"
    parts = []
    for name in names:
        path = table_path(folder, name)
        if table_exists(spark, path):
            parts.append(
                spark.read.parquet(path)
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("table_name"), F.lit(True).alias("present"), "rows")
            )
        else:
            parts.append(spark.createDataFrame([(name, False, None)], schema))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

