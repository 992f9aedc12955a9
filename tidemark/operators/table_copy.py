"""Copy the tables of a source database into the lake.

A copy job takes the tables that its selector names from the snapshot manifest,
reads each as its load plan says, and makes the copy current only when it is
complete.  A table that fails keeps its earlier copy and doesn't stop the others.

A parallel read splits a table by ranges of its split column.  The ranges are cut
at quantiles, not at equal widths, so each holds about as many rows however unevenly
the keys are spread.  The first and last range are open, so no key can fall outside.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.decode import parse_iso_utc
from tidemark.sources.versions import VersionedTable

#: Tables copied at once; each keeps its own connections to the source.
CONCURRENT_TABLES = 8


# ---------------------------------------------------------------- selecting


def takes(selector: str, module: str, name: str) -> bool:
    """Whether ``selector`` takes a table: ``all`` or nothing, a module, or a list of names, in any case."""
    wanted = selector.strip().lower()
    return wanted in ("", "all", module.lower()) or name.lower() in [part.strip() for part in wanted.split(",")]


def select_tables(manifest: DataFrame, selector: str) -> DataFrame:
    """The rows of a snapshot manifest that ``selector`` takes, by module and target table as in :func:`takes`."""
    wanted = selector.strip().lower()
    if wanted in ("", "all"):
        return manifest
    return manifest.where((F.lower("module") == wanted) | F.lower("target_table").isin([part.strip() for part in wanted.split(",")]))


# ---------------------------------------------------------------- key ranges


@dataclass(frozen=True)
class KeyRange:
    """Keys from ``lower`` up to but not including ``upper``; a side without a bound is open."""

    lower: int | None = None
    upper: int | None = None

    def condition(self, column: str) -> str:
        """The range as SQL on the quoted ``column``; the first range also takes NULL keys."""
        sides = [f"{column} >= {self.lower}"] if self.lower is not None else []
        sides += [f"{column} < {self.upper}"] if self.upper is not None else []
        inside = " AND ".join(sides) or "1 = 1"
        return inside if self.lower is not None else f"({inside} OR {column} IS NULL)"


def ranges_between(boundaries: Iterable[int]) -> list[KeyRange]:
    """The ranges that ``boundaries`` cut all keys into; repeated ones count once."""
    cuts = [None, *sorted(set(boundaries)), None]
    return [KeyRange(a, b) for a, b in zip(cuts, cuts[1:])]


# ---------------------------------------------------------------- sources


class TableSource(Protocol):
    """What a copy job needs from a source database; ``table`` is a row of the job's plan."""

    def boundaries(self, table: Row, ranges: int) -> list[int]:
        """Keys that cut the table's split column into about equally filled ``ranges``."""

    def read(self, table: Row, ranges: list[KeyRange]) -> DataFrame:
        """The rows in ``ranges``, one partition for each; the whole table if there are none."""


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class JdbcSource:
    """A database read with Spark's JDBC source.  The database finds the quantiles itself, from its index."""

    spark: SparkSession
    url: str
    properties: dict[str, str] = field(default_factory=dict)

    def boundaries(self, table: Row, ranges: int) -> list[int]:
        key, name = _quoted(table["split_column"]), f"{_quoted(table['table_schema'])}.{_quoted(table['table_name'])}"
        parts = f"SELECT {key} AS k, NTILE({ranges}) OVER (ORDER BY {key}) AS part FROM {name} WHERE {key} IS NOT NULL"
        query = f"(SELECT MIN(k) AS k FROM ({parts}) p WHERE part > 1 GROUP BY part) cuts"
        return [int(row["k"]) for row in self.spark.read.jdbc(self.url, query, properties=self.properties).collect()]

    def read(self, table: Row, ranges: list[KeyRange]) -> DataFrame:
        name = f"{_quoted(table['table_schema'])}.{_quoted(table['table_name'])}"
        if not ranges:
            return self.spark.read.jdbc(self.url, name, properties=self.properties)
        conditions = [r.condition(_quoted(table["split_column"])) for r in ranges]
        return self.spark.read.jdbc(self.url, name, predicates=conditions, properties=self.properties)


def lake_type(data_type: str, column_type: str) -> T.DataType:
    """The lake's type for a column of the source catalog; it holds every value of the source's type."""
    kind, unsigned = data_type.lower(), "unsigned" in column_type.lower()
    if kind in ("tinyint", "smallint", "mediumint", "int", "integer"):
        return T.LongType() if unsigned else T.IntegerType()
    if kind == "bigint":
        return T.DecimalType(20, 0) if unsigned else T.LongType()
    if kind in ("decimal", "numeric"):
        size = column_type.partition("(")[2].partition(")")[0].split(",")
        return T.DecimalType(int(size[0]), int(size[1]) if len(size) > 1 else 0) if size[0] else T.DecimalType(38, 10)
    plain = {"float": T.DoubleType(), "double": T.DoubleType(), "date": T.DateType(), "datetime": T.TimestampNTZType(), "timestamp": T.TimestampType()}
    return plain.get(kind, T.BinaryType() if kind.endswith(("blob", "binary")) else T.StringType())


def _typed(text: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.BinaryType):
        return F.unbase64(text)
    return parse_iso_utc(text) if isinstance(kind, T.TimestampType) else text.cast(kind)


class RecordSource:
    """A database delivered as one JSON object per row (``table_schema, table_name, record``) with its catalog.

    Values are read as text and then given the catalog's types, so large integers
    keep every digit.  A value that its type can't hold fails the table's copy.
    """

    def __init__(self, records: DataFrame, columns: DataFrame):
        self.records = records
        self.columns: dict[tuple[str, str], list[Row]] = {}
        for row in columns.orderBy("table_schema", "table_name", "ordinal_position").toLocalIterator():
            self.columns.setdefault((row["table_schema"], row["table_name"]), []).append(row)

    def _rows(self, table: Row) -> DataFrame:
        name = table["table_schema"], table["table_name"]
        columns = self.columns[name]
        texts = T.StructType([T.StructField(c["column_name"], T.StringType()) for c in columns])
        rows = self.records.where((F.col("table_schema") == name[0]) & (F.col("table_name") == name[1])).select(F.from_json("record", texts).alias("r"))
        return rows.select(*(_typed(F.col("r")[c["column_name"]], lake_type(c["data_type"], c["column_type"])).alias(c["column_name"]) for c in columns))

    def boundaries(self, table: Row, ranges: int) -> list[int]:
        shares = [i / ranges for i in range(1, ranges)]
        found = self._rows(table).agg(F.percentile_approx(F.col(_quoted(table["split_column"])), shares, 100 * ranges)).first()[0]
        return [int(key) for key in found or ()]

    def read(self, table: Row, ranges: list[KeyRange]) -> DataFrame:
        rows = self._rows(table)
        if not ranges:
            return rows
        key = _quoted(table["split_column"])
        whole = KeyRange(ranges[0].lower, ranges[-1].upper)
        return rows.where(F.expr(whole.condition(key))).repartitionByRange(len(ranges), F.col(key))


# ---------------------------------------------------------------- copying

COPY_RESULT = "table_schema string, table_name string, target_table string, strategy string, ranges int, rows bigint, status string, error string"


def copy_table(spark: SparkSession, table: Row, source: TableSource, target: VersionedTable) -> tuple[int, int]:
    """Copy one planned table and make the copy current; returns the number of ranges and of rows."""
    ranges: list[KeyRange] = []
    if table["strategy"] != "DIRECT" and table["split_column"]:
        ranges = ranges_between(source.boundaries(table, table["partitions"] * table["chunks"]))
    folder, step = target.new_folder(), table["partitions"] if ranges else 1
    for at in range(0, max(1, len(ranges)), step):  # the largest tables in several reads, to limit the connections
        source.read(table, ranges[at : at + step]).write.mode("append").parquet(folder)
    rows = spark.read.parquet(folder).count()
    target.commit([folder], note=rows)
    return len(ranges), rows


def copy_tables(spark: SparkSession, plan: DataFrame, source: TableSource, root: str) -> DataFrame:
    """Copy every table of ``plan`` to ``<root>/<table_schema>/<target_table>`` and report on each.

    ``plan`` has ``table_schema, table_name, target_table, split_column, strategy,
    partitions, chunks``; without a row it is an error, as a selector that takes
    nothing is a mistake.
    """
    tables = plan.collect()  # as many as the source's catalog lists
    if not tables:
        raise ValueError("the selector takes no table")

    def copy(table: Row) -> tuple:
        names = table["table_schema"], table["table_name"], table["target_table"], table["strategy"]
        try:
            target = VersionedTable(spark, f"{root.rstrip('/')}/{table['table_schema']}/{table['target_table']}")
            return (*names, *copy_table(spark, table, source, target), "success", None)
        except Exception as error:  # one table's failure must not stop the others
            return (*names, None, None, "failed", str(error))

    with ThreadPoolExecutor(CONCURRENT_TABLES) as pool:
        return spark.createDataFrame(list(pool.map(copy, tables)), COPY_RESULT)
