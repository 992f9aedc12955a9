"""Column decoders for change-envelope payload fields.

Every decoder is a native Spark expression (no Python UDF), so decoding stays
inside whole-stage code generation and runs on the executors at scan speed.
Invalid input never raises: it becomes NULL, or is passed through unchanged
where the field's rule says so.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Padded base64: groups of four alphabet characters, with an optional final
# group that carries one or two '=' padding characters.
PADDED_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"

# Text tokens accepted as booleans; anything else decodes to NULL.
TRUE_TOKENS = ["true", "TRUE", "1"]
FALSE_TOKENS = ["false", "FALSE", "0"]

_ISO_DATE_PREFIX = r"^\d{4}-\d{2}-\d{2}"
_EXPLICIT_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_quotes(col: Column | str) -> Column:
    """Remove one surrounding pair of double quotes, if present."""
    c = _c(col)
    return F.when(
        c.startswith('"') & c.endswith('"') & (F.length(c) >= 2),
        c.substr(F.lit(2), F.length(c) - 2),
    ).otherwise(c)


def utc_from_naive(ts_ntz: Column) -> Column:
    """Read a zone-less timestamp as UTC wall-clock time, whatever the session zone."""
    return F.make_timestamp(
        F.year(ts_ntz),
        F.month(ts_ntz),
        F.dayofmonth(ts_ntz),
        F.hour(ts_ntz),
        F.minute(ts_ntz),
        F.date_part(F.lit("SECOND"), ts_ntz),
        F.lit("UTC"),
    )


def parse_iso_utc(text: Column) -> Column:
    """ISO-8601 text to a timestamp; text without a zone is taken as UTC."""
    with_zone = text.try_cast(T.TimestampType())
    naive = utc_from_naive(text.try_cast(T.TimestampNTZType()))
    has_time_zone = text.rlike(r"[T ]\d") & text.rlike(_EXPLICIT_ZONE)
    return F.when(has_time_zone, with_zone).otherwise(naive)


def decode_timestamp(col: Column | str) -> Column:
    """Decode ISO text or an epoch number whose unit follows from its digit count.

    After stripping one pair of double quotes: text starting ``dddd-dd-dd`` is
    ISO (UTC when zone-less); otherwise an all-digit value of 10 digits is epoch
    seconds, 12-13 digits epoch milliseconds, 15-17 digits epoch microseconds.
    Anything else (negative numbers, other lengths, junk) is NULL.
    """
    return _unquoted_timestamp(strip_quotes(col))


def _unquoted_timestamp(s: Column) -> Column:
    digits = s.rlike(r"^\d+$")
    n = F.length(s)
    as_long = s.try_cast(T.LongType())
    return (
        F.when(s.rlike(_ISO_DATE_PREFIX), parse_iso_utc(s))
        .when(digits & (n == 10), F.timestamp_seconds(as_long))
        .when(digits & n.between(12, 13), F.timestamp_millis(as_long))
        .when(digits & n.between(15, 17), F.timestamp_micros(as_long))
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    micros = F.unix_micros(_c(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def decode_date(col: Column | str) -> Column:
    """As :func:`decode_timestamp`, then its UTC date; 4-5 digits are epoch days."""
    s = strip_quotes(col)
    days = s.rlike(r"^\d{4,5}$")
    return F.when(days, F.date_from_unix_date(s.try_cast(T.IntegerType()))).otherwise(
        utc_date(_unquoted_timestamp(s))
    )


def decode_boolean(col: Column | str) -> Column:
    """``true``/``TRUE``/``1`` and ``false``/``FALSE``/``0``; anything else is NULL."""
    c = _c(col)
    return F.when(c.isin(TRUE_TOKENS), F.lit(True)).when(c.isin(FALSE_TOKENS), F.lit(False))


def is_padded_base64(col: Column | str) -> Column:
    c = _c(col)
    return (F.length(c) > 0) & c.rlike(PADDED_BASE64)


def decode_decimal(col: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Base64 of a big-endian two's-complement unscaled integer, to ``decimal(p, s)``.

    Up to 16 bytes (128 bits) are folded exactly into ``decimal(38,0)`` from four
    32-bit limbs; negative values are complemented first so no unary minus (which
    would lose digits) is needed.  Invalid or empty base64, and values that do not
    fit the target precision, give NULL.
    """
    c = _c(col)
    raw_hex = F.hex(F.try_to_binary(c, F.lit("base64")))
    negative = raw_hex.substr(1, 1).isin(list("89ABCDEF"))
    magnitude_hex = F.when(
        negative, F.translate(raw_hex, "0123456789ABCDEF", "FEDCBA9876543210")
    ).otherwise(raw_hex)
    trimmed = F.regexp_replace(magnitude_hex, r"^0+", "")
    if precision <= 18:
        # 16 hex digits (64 bits) already exceed 18 decimal digits: one conv suffices.
        max_digits = 16
        acc = F.conv(F.when(trimmed == "", F.lit("0")).otherwise(trimmed), 16, 10).cast(T.DecimalType(20, 0))
        limb_type = T.DecimalType(20, 0)
    else:
        max_digits = 32
        padded = F.lpad(trimmed, 32, "0")
        limb_type = T.DecimalType(38, 0)
        acc = F.lit(0).cast(limb_type)
        base = F.lit(4294967296).cast(limb_type)
        for i in range(4):
            limb = F.conv(padded.substr(1 + 8 * i, 8), 16, 10).cast(limb_type)
            acc = F.try_add(F.try_multiply(acc, base), limb)
    unscaled = F.when(negative, F.try_subtract(F.lit(-1).cast(limb_type), acc)).otherwise(acc)
    scaled = F.concat(unscaled.cast("string"), F.lit(f"E-{scale}"))
    valid = is_padded_base64(c) & raw_hex.isNotNull() & (F.length(trimmed) <= max_digits)
    return F.when(valid, scaled.try_cast(T.DecimalType(precision, scale)))


def decode_text(col: Column | str) -> Column:
    """Padded base64 of UTF-8 text is decoded; empty gives NULL; anything else is kept."""
    c = _c(col)
    decoded = F.try_validate_utf8(F.try_to_binary(c, F.lit("base64")).cast("string"))
    return (
        F.when(c.isNull() | (c == ""), F.lit(None).cast("string"))
        .when(is_padded_base64(c) & decoded.isNotNull(), decoded)
        .otherwise(c)
    )


def decode_integral(col: Column | str) -> Column:
    """Integral JSON number text to bigint; anything else is NULL."""
    c = _c(col)
    return F.when(c.rlike(r"^-?\d+$"), c.try_cast(T.LongType()))


def decode_field(raw: Column, data_type: T.DataType, name: str, text_columns: set[str]) -> Column:
    """Decode one raw payload text by its target type (and by name for encoded text)."""
    if name in text_columns:
        return decode_text(raw)
    if isinstance(data_type, T.TimestampType | T.TimestampNTZType):
        ts = decode_timestamp(raw)
        return ts if isinstance(data_type, T.TimestampType) else ts.cast(T.TimestampNTZType())
    if isinstance(data_type, T.DateType):
        return decode_date(raw)
    if isinstance(data_type, T.DecimalType):
        return decode_decimal(raw, data_type.precision, data_type.scale)
    if isinstance(data_type, T.BooleanType):
        return decode_boolean(raw)
    if isinstance(data_type, T.LongType | T.IntegerType | T.ShortType | T.ByteType):
        return decode_integral(raw).try_cast(data_type)
    if isinstance(data_type, T.StringType):
        return raw
    return raw.try_cast(data_type)


def decode_columns(
    raw_struct: Column, schema: T.StructType, text_columns: set[str] | frozenset[str] = frozenset()
) -> list[Column]:
    """Decoded, aliased columns for every field of ``schema`` from a struct of raw texts."""
    return [
        decode_field(raw_struct[f.name], f.dataType, f.name, set(text_columns)).alias(f.name)
        for f in schema.fields
    ]
