"""Exports to a warehouse that is attached to the session as a catalog.

Any catalog works: the session's own, or a remote database through Spark's JDBC
catalog.  Table names may carry the catalog's and schema's name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMPLEX = (T.ArrayType, T.MapType, T.StructType)


def stringify_complex(df: DataFrame) -> DataFrame:
    """Array, map and struct columns as JSON text, for destinations without those types."""
    return df.select(*[F.to_json(f.name).alias(f.name) if isinstance(f.dataType, _COMPLEX) else F.col(f.name) for f in df.schema.fields])


@dataclass(frozen=True)
class Loaded:
    """What a load did to a warehouse table."""

    created: bool
    rows_before: int


def reload_table(df: DataFrame, table: str) -> Loaded:
    """Make ``df`` the rows of ``table``: an existing one keeps its definition, a missing one is created.

    Columns are matched by name; an existing table that lacks one of them, or has
    more, is an error and keeps its rows.  ``df`` must not read ``table``, and should
    be stored before, so that nothing but the load itself can fail once the table is
    emptied.  Repeating a load changes no row.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        df.write.saveAsTable(table)
        return Loaded(True, 0)
    target = spark.table(table)
    if sorted(map(str.lower, target.columns)) != sorted(map(str.lower, df.columns)):
        raise ValueError(f"{table} has columns {target.columns}, the rows have {df.columns}")
    rows = target.count()
    df.select(*target.columns).write.insertInto(table, overwrite=True)
    return Loaded(False, rows)


def replace_table(df: DataFrame, table: str) -> None:
    """Define ``table`` anew from ``df``, with complex columns turned into JSON text."""
    stringify_complex(df).write.mode("overwrite").saveAsTable(table)
