"""UTF-8 handling of message keys and values.

Message values arrive as bytes. A value is text only when it is well-formed,
shortest-form UTF-8 without surrogate code points; Spark's ``is_valid_utf8``
checks exactly that on the raw bytes, so decoding never replaces a character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATUS_OK = "ok"
STATUS_NULL = "null"
STATUS_INVALID = "invalid"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_utf8(value: str | Column) -> Column:
    """True when the bytes are valid UTF-8, NULL for a NULL value."""
    return F.is_valid_utf8(_col(value).cast("string"))


def utf8_status(value: str | Column) -> Column:
    """'ok', 'null' or 'invalid' for each value."""
    v = _col(value)
    return (
        F.when(v.isNull(), F.lit(STATUS_NULL))
        .when(is_valid_utf8(v), F.lit(STATUS_OK))
        .otherwise(F.lit(STATUS_INVALID))
    )


def decode_utf8(value: str | Column) -> Column:
    """Decoded text of valid values; NULL for NULL or invalid bytes (marking mode)."""
    v = _col(value)
    return F.when(is_valid_utf8(v), v.cast("string"))


def decode_utf8_strict(value: str | Column) -> Column:
    """Decoded text; an invalid value fails the job (NULL stays NULL)."""
    v = _col(value)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(is_valid_utf8(v), v.cast("string"))
        .otherwise(F.raise_error(F.lit("message value is not valid UTF-8")).cast("string"))
    )


def encode_utf8(text: str | Column) -> Column:
    """UTF-8 bytes of a string column. Spark strings are UTF-8 already, so this is exact."""
    return _col(text).cast("binary")


def utf8_literal(text: str) -> Column:
    """UTF-8 bytes of a constant, e.g. the message key ``raw``."""
    return F.lit(text).cast("binary")
