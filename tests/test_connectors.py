"""URL fetching on executors and JDBC DDL rendering."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T
from inloom.sinks import jdbc
from inloom.sinks.tables import CONTACT_SCHEMA
from inloom.sources.tables import read_table


def test_contact_table_ddl():
    schema = T.StructType(CONTACT_SCHEMA.fields[2:])
    assert jdbc.create_table_sql("mdm", "Contacts", schema) == (
        'CREATE TABLE IF NOT EXISTS "mdm"."contacts" (id BIGSERIAL PRIMARY KEY, '
        'date_created TIMESTAMP DEFAULT CURRENT_TIMESTAMP, "name" TEXT, "address" TEXT, "phone" TEXT, "email" TEXT)'
    )
    derby = jdbc.create_table_sql("mdm", "contacts", schema, dialect="derby")
    assert "GENERATED ALWAYS AS IDENTITY" in derby and '"name" CLOB' in derby


def test_ddl_refuses_generated_names():
    with pytest.raises(ValueError):
        jdbc.create_table_sql("mdm", "t", T.StructType([T.StructField("ID", T.IntegerType())]))
    with pytest.raises(ValueError):
        jdbc.create_table_sql("mdm", "t", T.StructType([T.StructField("a", T.IntegerType()),
                                                        T.StructField("A", T.IntegerType())]))


def test_credentials_from_environment(monkeypatch):
    monkeypatch.setenv(jdbc.USER_ENV, "loader")
    monkeypatch.setenv(jdbc.PASSWORD_ENV, "not-a-real-secret")  # made up for the test
    assert jdbc.connection_properties() == {"user": "loader", "password": "not-a-real-secret"}


def test_csv_reader_and_type_conforming(spark, scratch_dir):
    from inloom.functions.sql_types import column_sql_types, conform
    from inloom.sources.csv_files import read_csv

    path = os.path.join(scratch_dir, "emp.csv")
    # Made-up employee rows for the test.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('EMPLOYEE_ID,LAST_NAME,SALARY,BIG,FLAG,HIRED\n'
                 '007,"Q""uin",1.5,3000000000,true,21-JUN-07\n'
                 '8,"Lee, Jr.",,1,false,13-JAN-08\n')
    df = read_csv(spark, path)
    assert [tuple(r) for r in df.collect()][1][1] == "Lee, Jr."
    assert df.collect()[0]["LAST_NAME"] == 'Q"uin' and df.collect()[1]["SALARY"] is None
    assert column_sql_types(df.schema) == [
        ("employee_id", "integer"), ("last_name", "text"), ("salary", "double precision"),
        ("big", "text"), ("flag", "text"), ("hired", "text"),
    ]
    conformed = conform(df)
    assert dict(conformed.dtypes) == {"EMPLOYEE_ID": "int", "LAST_NAME": "string", "SALARY": "double",
                                      "BIG": "string", "FLAG": "string", "HIRED": "string"}
    assert conformed.collect()[0]["BIG"] == "3000000000"


def test_exactly_once_batch_statements():
    stmts = jdbc.commit_batch_sql("mdm", "contacts", "stream-000000000007", ["name", "email"])
    assert stmts[0] == (
        'INSERT INTO "mdm"."contacts" ("name", "email") SELECT "name", "email" '
        'FROM "mdm"."contacts__stage__stream_000000000007" WHERE NOT EXISTS '
        "(SELECT 1 FROM \"mdm\".\"load_batches\" WHERE target = 'contacts' AND batch = 'stream-000000000007')"
    )
    assert stmts[1].startswith('INSERT INTO "mdm"."load_batches" (target, batch)')
    assert stmts[2] == 'DROP TABLE "mdm"."contacts__stage__stream_000000000007"'
    assert "PRIMARY KEY (target, batch)" in jdbc.create_batches_sql("mdm")
