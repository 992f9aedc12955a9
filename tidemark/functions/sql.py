"""Decoders that SQL queries can call by name."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidemark.functions.decode import PADDED_BASE64


def register_decoders(spark: SparkSession) -> None:
    """Define ``decode_text(encoded)`` in the session, as :func:`tidemark.functions.decode.decode_text`.

    It is a SQL expression, not a Python function, so queries that call it stay
    within the JVM.
    """
    text = "try_validate_utf8(CAST(try_to_binary(encoded, 'base64') AS STRING))"
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION decode_text(encoded STRING) RETURNS STRING
        RETURN CASE WHEN encoded IS NULL OR encoded = '' THEN NULL
                    WHEN encoded RLIKE r'{PADDED_BASE64}' THEN coalesce({text}, encoded)
                    ELSE encoded END
    """)
