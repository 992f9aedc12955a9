"""Copy all tables of a delivered source database in one pass over its records.

A source database has thousands of tables, most of them small, so a copy that runs
Spark jobs for each table spends its time on starting jobs.  Here Spark parses and
types the records of all tables together and deals them out by table and key range.
Each task then writes the Parquet files of the tables it was dealt.

Tables differ in their columns, but the rows of one DataFrame can't.  So a typed
record has one list for each type, with the values of the table's columns of that
type, and the columns get their names when the files are written.

A table becomes current only if all its records fit its types.  One that doesn't is
copied by itself, as in :mod:`tidemark.operators.table_copy`, which reports the error.
"""

from __future__ import annotations

import uuid
import warnings
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.decode import parse_iso_utc
from tidemark.operators.table_copy import COPY_RESULT, RecordSource, copy_tables, lake_type
from tidemark.sources.lake import materialize, run_folder, task_file_system, write_table
from tidemark.sources.versions import append_version

#: Size at which a task writes the rows it has gathered for a table as a row group.
ROW_GROUP_BYTES = 64 << 20

_TABLE = ["table_schema", "table_name"]
_KEY = T.DecimalType(20, 0)  # holds the keys of every integer type
_LAYOUT = "no int, table_schema string, table_name string, split_column string, wanted int, names array<array<string>>"


# ---------------------------------------------------------------- layouts


@dataclass(frozen=True)
class Layout:
    """A table's folder in the lake and, for each column, its name, its type's list and its place there."""

    folder: str
    columns: list[tuple[str, int, int]]

    def names(self, lists: int) -> list[list[str]]:
        """The column names in each of the ``lists``."""
        return [[name for name, at, _ in self.columns if at == i] for i in range(lists)]


def _layout(table: Row, columns: list[Row], kinds: list[T.DataType]) -> Layout | None:
    """The layout of ``table``, adding new types to ``kinds``; None if Spark can't hold its columns."""
    if len({c["column_name"].lower() for c in columns}) < len(columns):
        return None
    placed: list[tuple[str, int, int]] = []
    for column in columns:
        try:
            kind = lake_type(column["data_type"], column["column_type"])
        except ValueError:
            return None
        if isinstance(kind, T.DecimalType) and not 0 <= kind.scale <= kind.precision <= 38:
            return None
        if kind not in kinds:
            kinds.append(kind)
        at = kinds.index(kind)
        placed.append((column["column_name"], at, sum(p[1] == at for p in placed)))
    return Layout(f"{table['table_schema']}/{table['target_table']}", placed)


# ---------------------------------------------------------------- typing and dealing out


def _fields() -> Column:
    return F.from_json("record", T.MapType(T.StringType(), T.StringType()))


def _key() -> Column:
    return F.element_at("fields", F.col("split_column")).try_cast(_KEY)


def _cuts(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Per table read in ranges, the keys that cut its split column into about equally filled ones."""
    ranged = layouts.where("wanted > 0").select("no", *_TABLE, "split_column", "wanted")
    wanted = [row["wanted"] for row in ranged.select("wanted").distinct().collect()]
    if not wanted:
        return layouts.select("no", F.array().cast(T.ArrayType(_KEY)).alias("cuts"))
    keys = records.join(ranged, _TABLE).withColumn("fields", _fields()).select("no", "wanted", _key().alias("key"))
    found = [F.percentile_approx(F.when(F.col("wanted") == n, F.col("key")), [i / n for i in range(1, n)], 100 * n) for n in wanted]
    return keys.groupBy("no").agg(*(cuts.alias(f"of_{n}") for n, cuts in zip(wanted, found))).select(
        "no", F.array_sort(F.array_distinct(F.coalesce(*(f"of_{n}" for n in wanted)))).alias("cuts")
    )


def _range_number(most: int) -> Column:
    """How many of up to ``most`` sorted ``cuts`` are at or below ``key``, by bisection."""
    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(max(1, most.bit_length())))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get("cuts", at + step - 1) <= F.col("key"), at + step).otherwise(at))


def _values(at: int, kind: T.DataType) -> Column:
    """The record's values for the columns of list ``at``; NULL where ``kind`` can't hold one."""

    def value(name: Column) -> Column:
        text = F.element_at("fields", name)
        if isinstance(kind, T.BinaryType):
            return F.try_to_binary(text, F.lit("base64"))
        return parse_iso_utc(text) if isinstance(kind, T.TimestampType) else text.try_cast(kind)

    return F.transform(F.col("names")[at], value)


def _fits(kinds: list[T.DataType]) -> Column:
    """Whether the record could be read and no value was lost to its type; bad instants are NULL by design."""
    fits = F.col("record").isNull() | (F.col("fields").isNotNull() & (F.size(F.array_distinct(F.map_keys("fields"))) == F.size("fields")))
    for at, kind in enumerate(kinds):
        if not isinstance(kind, (T.StringType, T.TimestampType)):
            given = F.filter(F.col("names")[at], lambda name: F.element_at("fields", name).isNotNull())
            fits &= F.size(F.array_compact(f"v{at}")) == F.size(given)
    return F.coalesce(fits, F.lit(False))


def _dealt(records: DataFrame, layouts: DataFrame, kinds: list[T.DataType], most_cuts: int) -> DataFrame:
    """Typed records, those of one table and key range together.  Each table also has a row that is no record."""
    records = records.select(*_TABLE, "record", F.lit(True).alias("is_record"))
    every = records.unionByName(layouts.select(*_TABLE, F.lit(None).cast("string").alias("record"), F.lit(False).alias("is_record")))
    typed = (
        every.join(layouts, _TABLE)
        .withColumn("fields", _fields())
        .withColumn("key", _key())
        .select("no", _range_number(most_cuts).alias("part"), "is_record", "record", "fields", "names", *(_values(i, kind).alias(f"v{i}") for i, kind in enumerate(kinds)))
        .select("no", "part", "is_record", _fits(kinds).alias("fits"), *(f"v{i}" for i in range(len(kinds))))
    )
    return typed.hint("rebalance", "no", "part").sortWithinPartitions("no", "part")


# ---------------------------------------------------------------- writing


def _by_table(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Sorted batches cut where the table changes."""
    for batch in batches:
        numbers = batch.column("no").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield int(numbers[start]), batch.slice(start, end - start)


def _named(rows: pa.RecordBatch, layout: Layout) -> pa.Table:
    """The records among ``rows`` with the columns of their table."""
    rows = rows.filter(rows.column("is_record"))
    return pa.table({name: pc.list_element(rows.column(f"v{at}"), place) for name, at, place in layout.columns})


class _TableFile:
    """A Parquet file in a folder of its own; rows are gathered into large row groups."""

    def __init__(self, files: FileSystem, folder: str):
        self.files, self.folder = files, folder
        self.writer: pq.ParquetWriter | None = None
        self.held: list[pa.Table] = []
        self.rows = 0

    def add(self, rows: pa.Table) -> None:
        if self.writer is None:
            self.files.create_dir(self.folder)
            self.writer = pq.ParquetWriter(f"{self.folder}/part-0.parquet", rows.schema, filesystem=self.files)
        self.held.append(rows)
        self.rows += rows.num_rows
        if sum(held.nbytes for held in self.held) >= ROW_GROUP_BYTES:
            self._write_held()

    def _write_held(self) -> None:
        self.writer.write_table(pa.concat_tables(self.held))
        self.held = []

    def close(self) -> None:
        if self.held:
            self._write_held()
        if self.writer is not None:
            self.writer.close()


def _done(step: Callable[..., None], *args: object) -> bool:
    """Whether ``step`` could write; a table that can't be written must not stop the others."""
    try:
        step(*args)
    except (OSError, pa.ArrowException):
        return False
    return True


def _file_writer(files: FileSystem, root: str, layouts: dict[int, Layout]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for tasks that writes each table's rows to a new folder and reports folder, rows and success."""

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for no, pieces in groupby(_by_table(batches), itemgetter(0)):
            folder = f"{layouts[no].folder}/files/{uuid.uuid4().hex}"
            file, whole = _TableFile(files, f"{root}/{folder}"), True
            for _, piece in pieces:
                whole = whole and pc.all(piece.column("fits")).as_py() and _done(file.add, _named(piece, layouts[no]))
            whole = _done(file.close) and whole
            yield pa.RecordBatch.from_pydict({"no": pa.array([no], pa.int32()), "folder": [folder], "rows": [file.rows], "whole": [whole]})

    return write


def _version_writer(files: FileSystem, root: str, lake: str, layouts: dict[int, Layout]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for tasks that makes each table's new folders its current version and returns the tables done."""

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            current = [
                _done(append_version, files, f"{root}/{layouts[row['no']].folder}", [f"{lake}/{folder}" for folder in row["folders"]], row["rows"])
                for row in batch.to_pylist()
            ]
            yield batch.select(["no", "rows"]).filter(pa.array(current, pa.bool_()))

    return write


# ---------------------------------------------------------------- copying


def _copy_together(spark: SparkSession, tables: list[Row], source: RecordSource, lake: str) -> dict[int, tuple[int, int]]:
    """Copy the tables whose records all fit; returns the ranges and rows of each by its place in ``tables``."""
    files, root = task_file_system(spark, lake)
    kinds: list[T.DataType] = []
    found = {no: _layout(table, source.columns[table["table_schema"], table["table_name"]], kinds) for no, table in enumerate(tables)}
    layouts = {no: layout for no, layout in found.items() if layout}
    if not layouts:
        return {}
    in_ranges = {no for no in layouts if tables[no]["strategy"] != "DIRECT" and tables[no]["split_column"]}
    listed = [
        (no, *(tables[no][c] for c in (*_TABLE, "split_column")), tables[no]["partitions"] * tables[no]["chunks"] if no in in_ranges else 0, layout.names(len(kinds)))
        for no, layout in layouts.items()
    ]
    scratch = run_folder(spark, "record_copy")
    plain = materialize(spark.createDataFrame(listed, _LAYOUT), f"{scratch}/layouts")
    cut = materialize(plain.join(_cuts(source.records, plain), "no", "left"), f"{scratch}/cuts")
    dealt = _dealt(source.records, cut, kinds, max(row[4] for row in listed))
    written = materialize(dealt.mapInArrow(_file_writer(files, root, layouts), "no int, folder string, rows bigint, whole boolean"), f"{scratch}/written")
    complete = written.groupBy("no").agg(F.sum("rows").alias("rows"), F.collect_list("folder").alias("folders"), F.every("whole").alias("whole")).where("whole").drop("whole")
    spread = complete.repartition(4 * spark.sparkContext.defaultParallelism, "no")  # the work is in the files, not in these few bytes
    current = materialize(spread.mapInArrow(_version_writer(files, root, lake, layouts), "no int, rows bigint"), f"{scratch}/current")
    ranges = F.when(F.col("wanted") > 0, F.when(F.col("cuts").isNull(), 1).otherwise(F.size("cuts") + 1)).otherwise(0)
    return {row["no"]: (row["ranges"], row["rows"]) for row in current.join(cut, "no").select("no", ranges.alias("ranges"), "rows").collect()}


def copy_records(spark: SparkSession, plan: DataFrame, records: DataFrame, columns: DataFrame, lake: str) -> DataFrame:
    """Copy every table of ``plan`` from ``records`` as :func:`~tidemark.operators.table_copy.copy_tables` does, but together.

    ``records`` and ``columns`` are those of :class:`~tidemark.operators.table_copy.RecordSource`.  Tables are copied one by
    one only if a record doesn't fit, or if tasks can't write to the lake's file system by themselves.
    """
    lake = lake.rstrip("/")
    tables = plan.collect()  # as many as the source's catalog lists
    try:
        done = _copy_together(spark, tables, RecordSource(records, columns), lake)
    except Exception as error:  # one table's failure must not stop the others
        warnings.warn(f"copying the tables one by one, as they can't be copied together: {error}", stacklevel=2)
        done = {}
    names = [(t["table_schema"], t["table_name"], t["target_table"], t["strategy"]) for t in tables]
    results = spark.createDataFrame([(*names[no], *counts, "success", None) for no, counts in done.items()], COPY_RESULT)
    if tables and len(done) == len(tables):
        return results
    left = spark.createDataFrame([table for no, table in enumerate(tables) if no not in done], plan.schema)
    # One folder per table, so that each copy opens only its own records.
    staged = f"{run_folder(spark, 'source_records')}/records"
    write_table(records.join(left.select(*_TABLE).distinct(), _TABLE, "left_semi").hint("rebalance", *_TABLE), staged, partition_by=_TABLE)
    source = RecordSource(spark.read.schema(records.schema).parquet(staged), columns)
    return results.unionByName(copy_tables(spark, left, source, lake))
