"""Contact records: ``Name;Address;Phone;Email`` with no header, quoting or escaping.

A record is split at every delimiter, empty fields kept; a double quote is an
ordinary character. Records are accepted by field count, either exactly four
(the reader's rule) or at least four (the loader's rule).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from inloom.functions.payload import STATUS_INVALID, STATUS_NULL, utf8_status

DELIMITER = ";"
CONTACT_FIELDS = ("name", "address", "phone", "email")

REASON_NULL = "null_value"
REASON_BAD_UTF8 = "bad_utf8"
REASON_ARITY = "arity"

ARITY_EXACT = "exact"
ARITY_AT_LEAST = "at_least"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(text: str | Column, delimiter: str = DELIMITER) -> Column:
    """Array of fields; k delimiters give k + 1 fields, '' gives ['']."""
    return F.split(_col(text), re.escape(delimiter), -1)


def field_count(text: str | Column, delimiter: str = DELIMITER) -> Column:
    """Number of delimiters plus one, without materialising the array."""
    t = _col(text)
    return (F.length(t) - F.length(F.replace(t, F.lit(delimiter), F.lit(""))) + 1).cast("int")


def arity_ok(count: Column, arity: int = 4, rule: str = ARITY_EXACT) -> Column:
    if rule == ARITY_EXACT:
        return count == F.lit(arity)
    if rule == ARITY_AT_LEAST:
        return count >= F.lit(arity)
    raise ValueError(f"unknown arity rule {rule!r}")


def positional(fields: str | Column, names=CONTACT_FIELDS) -> list[Column]:
    """Name fields 0..n-1; extra fields are dropped, missing ones are NULL."""
    f = _col(fields)
    return [F.get(f, i).alias(n) for i, n in enumerate(names)]


def flatten_newlines(text: str | Column) -> Column:
    """Each CR and each LF becomes one space (CRLF gives two), so the length is kept."""
    return F.replace(F.replace(_col(text), F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def join_fields(cols, delimiter: str = DELIMITER) -> Column:
    """Join fields in order; NULL fields count as '' so no field shifts."""
    return F.concat_ws(delimiter, *[F.coalesce(_col(c), F.lit("")) for c in cols])


def reject_reason(value: str | Column, arity: int = 4, rule: str = ARITY_EXACT) -> Column:
    """First failing check of a message value, or NULL when it is an accepted record."""
    v = _col(value)
    status = utf8_status(v)
    count = field_count(v.cast("string"))
    return (
        F.when(status == STATUS_NULL, F.lit(REASON_NULL))
        .when(status == STATUS_INVALID, F.lit(REASON_BAD_UTF8))
        .when(~arity_ok(count, arity, rule), F.lit(REASON_ARITY))
    )


def contains_delimiter(cols, delimiter: str = DELIMITER) -> Column:
    """True when any of the columns holds the delimiter (it would not survive a round trip)."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.contains(_col(c), F.lit(delimiter)), F.lit(False))
    return cond
