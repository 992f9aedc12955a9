"""Deliver each tenant's rows as encrypted text files that only that tenant can open.

A file is one line: the base64 text of an AES-GCM payload, which holds delimited
text with a header line.  One payload per file means that an altered file fails its
authentication as a whole.  Every recipient has a folder and a key of its own; the
folder is named by a hash, since names may differ only in case or outer spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Stands for NULL while reading.  Delivered text holds no control characters, so no value equals it.
NO_VALUE = "\u0001"
READ_OPTIONS = {"quote": '"', "escape": '"', "nullValue": NO_VALUE, "emptyValue": "", "maxCharsPerColumn": "-1"}
INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def recipient_keys(recipients: DataFrame, master_key: bytes) -> DataFrame:
    """``recipient, key``: a 256-bit key for each recipient, derived from ``master_key``.

    Keep the result in a secret store.  A recipient's key tells nothing about another's.
    """
    master = F.unhex(F.lit(master_key.hex()))
    inner = F.unhex(F.sha2(F.concat(master, F.col("recipient").cast("binary")), 256))
    return recipients.select("recipient", F.unhex(F.sha2(F.concat(master, inner), 256)).alias("key"))


def recipient_folder(recipient: Column) -> Column:
    return F.sha2(recipient.cast("binary"), 256)


def _field(column: Column, data_type: T.DataType) -> Column:
    """A value as delimited text: quoted, or nothing at all for NULL."""
    text = F.date_format(column, INSTANT) if isinstance(data_type, T.TimestampType) else column.cast("string")
    return F.coalesce(F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')), F.lit(""))


def deliver(rows: DataFrame, keys: DataFrame, drop_folder: str, rows_per_file: int = 50_000) -> None:
    """Write ``rows`` (``recipient`` and values without line breaks) as encrypted files.

    A recipient with many rows gets many files, filled by several tasks.  Only
    encrypted text reaches ``drop_folder``.  Rows without a recipient stay behind.
    """
    fields = [f for f in rows.schema.fields if f.name != "recipient"]
    header = ",".join(f'"{f.name}"' for f in fields)
    line = F.concat_ws(",", *(_field(F.col(f.name), f.dataType) for f in fields))
    files = rows.groupBy("recipient").agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("files")).join(keys, "recipient")
    lines = rows.select("recipient", line.alias("line")).join(files, "recipient")
    spread = lines.select("recipient", "key", "line", F.pmod(F.xxhash64("line"), "files").alias("file"))
    text = F.concat_ws("\n", F.lit(header), F.collect_list("line"))
    packed = spread.groupBy("recipient", "key", "file").agg(text.alias("text"))
    sealed = packed.select(
        recipient_folder(F.col("recipient")).alias("recipient"), F.base64(F.aes_encrypt(F.col("text").cast("binary"), "key", F.lit("GCM"))).alias("value")
    )
    # Base64 text breaks into lines of 76 characters, which would let a file be read in part.
    sealed.withColumn("value", F.regexp_replace("value", r"\s", "")).write.partitionBy("recipient").option("maxRecordsPerFile", 1).text(drop_folder)


def open_delivery(spark: SparkSession, drop_folder: str, keys: DataFrame, schema: T.StructType) -> DataFrame:
    """What the holders of ``keys`` read from their own folders: ``recipient`` and the columns of ``schema``.

    A file that was altered, or that another key encrypted, is an error.
    """
    boxes = spark.read.schema("value string, recipient string").text(drop_folder).withColumnRenamed("recipient", "box")
    own = boxes.join(keys.withColumn("box", recipient_folder(F.col("recipient"))), "box")
    plain = F.try_aes_decrypt(F.try_to_binary("value", F.lit("base64")), F.col("key"), F.lit("GCM"))
    plain = F.coalesce(plain.cast("string"), F.raise_error(F.lit("a delivered file was altered or isn't for this key")).cast("string"))
    lines = own.select("recipient", F.explode(F.slice(F.split(plain, "\n"), 2, 2**31 - 1)).alias("line"))
    texts = ", ".join(f"`{f.name}` string" for f in schema.fields)
    parsed = lines.select("recipient", F.from_csv("line", F.lit(texts), READ_OPTIONS).alias("v"))
    return parsed.select("recipient", *(F.col("v")[f.name].cast(f.dataType).alias(f.name) for f in schema.fields))
