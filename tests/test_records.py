"""Record, payload and CSV field functions on small rows built here."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from inloom.functions.payload import decode_utf8, utf8_status
from inloom.functions.records import (
    ARITY_AT_LEAST, ARITY_EXACT, arity_ok, field_count, flatten_newlines, join_fields, split_fields,
)
from inloom.operators import messages as msg

# Made-up contact lines for the tests (not real people).
F3_CASES = [
    ("Ann Lee;1 Elm St, Dover;555-0100;ann@example.com", True, True),
    ("Ann;Elm;;", True, True),
    (" Zoë ;Elm;555;z@example.com", True, True),
    ("Ann;Elm;555", False, False),
    ("Ann;Elm;555;a@example.com;x", False, True),
    ('"Lee;Ann";Elm;555;a@example.com', False, True),
    ("", False, False),
]


def test_arity_rules(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in F3_CASES], "t string")
    got = df.select(
        arity_ok(field_count("t"), 4, ARITY_EXACT).alias("exact"),
        arity_ok(field_count("t"), 4, ARITY_AT_LEAST).alias("least"),
    ).collect()
    assert [(r.exact, r.least) for r in got] == [(e, a) for _, e, a in F3_CASES]


def test_split_keeps_empty_fields_and_spaces(spark):
    df = spark.createDataFrame([("Ann;;;",), (" Zoë ;a;b;c",), ("",)], "t string")
    got = [r[0] for r in df.select(split_fields("t")).collect()]
    assert got == [["Ann", "", "", ""], [" Zoë ", "a", "b", "c"], [""]]


def test_utf8_marking(spark):
    vals = [b"abc", b"", b"\xffa", b"\xc3", b"\xed\xa0\x80", b"\xc0\xaf", "é".encode(), b"\xef\xbb\xbfx", None]
    df = spark.createDataFrame([(v,) for v in vals], "v binary")
    got = df.select(decode_utf8("v").alias("t"), utf8_status("v").alias("s")).collect()
    assert [r.s for r in got] == ["ok", "ok", "invalid", "invalid", "invalid", "invalid", "ok", "ok", "null"]
    assert got[7].t == "﻿x"  # the byte-order mark is kept


def test_strict_decode_fails_on_bad_bytes(spark):
    from inloom.functions.payload import decode_utf8_strict
    df = spark.createDataFrame([(b"\xffa",)], "v binary")
    with pytest.raises(PySparkException):
        df.select(decode_utf8_strict("v")).collect()


def test_flatten_keeps_length(spark):
    df = spark.createDataFrame([("a\nb\r\nc",)], "t string")
    assert df.select(flatten_newlines("t")).first()[0] == "a b  c"


def test_join_fields_null_as_empty(spark):
    df = spark.createDataFrame([("a", None, "c", None)], "a string, b string, c string, d string")
    assert df.select(join_fields(["a", "b", "c", "d"])).first()[0] == "a;;c;"


field_text = st.text(alphabet=st.characters(blacklist_characters=";", blacklist_categories=("Cs",)), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(field_text, field_text, field_text, field_text), min_size=1, max_size=8))
def test_split_undoes_join(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    back = df.select(split_fields(join_fields(["a", "b", "c", "d"])).alias("f")).collect()
    assert [tuple(r.f) for r in back] == rows


CSV_LINES = [
    ('1,Ann,"Lee, Jr.",x', False, ["1", "Ann", "Lee, Jr.", "x"]),
    ('1,"Q""uin",,z', False, ["1", 'Q"uin', None, "z"]),
    (',a,', False, [None, "a", None]),
    ('1,Ann"s,b', False, ["1", 'Ann"s', "b"]),
    ('1,"open,b', True, None),
    ('"x""', True, None),
]


def test_fail_on_short_raises(spark):
    rows = [(b"k", b"a;b", "t", 0, 1, None)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    with pytest.raises(PySparkException):
        msg.fail_on_short(df).collect()


def test_reject_reasons(spark):
    rows = [(None,), (b"\xffa",), (b"a;b;c",), (b"a;b;c;d",), (b"",)]
    df = spark.createDataFrame([(b"k", v, "t", 0, i, None) for i, (v,) in enumerate(rows)],
                               "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    got = msg.quarantine_split(df).orderBy("offset").collect()
    assert [r.reason for r in got] == ["null_value", "bad_utf8", "arity", None, "arity"]
    assert [r.status for r in got] == ["rejected", "rejected", "rejected", "accepted", "rejected"]
