"""Target tables in a SQL database over JDBC.

Provisioning renders the same plan as the Parquet targets as DDL: create the
schema if missing, then the table with a generated ``id`` and a
``date_created`` defaulting to the load time, then the input columns typed by
:mod:`inloom.functions.sql_types`. Rows are appended by column name through
Spark's JDBC writer, one transaction per task; the database assigns id and
date_created. Names are lower-cased and quoted. Credentials come from the
environment, never from arguments.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from inloom.functions.csv_fields import GENERATED_COLUMNS
from inloom.functions.sql_types import column_sql_types

USER_ENV = "INLOOM_DB_USER"
PASSWORD_ENV = "INLOOM_DB_PASSWORD"

# Per dialect: generated id column, load-time column, and replacements of target types.
DIALECTS = {
    "postgres": {
        "id": "id BIGSERIAL PRIMARY KEY",
        "date_created": "date_created TIMESTAMP DEFAULT CURRENT_TIMESTAMP",
        "types": {},
        "create_schema": 'CREATE SCHEMA IF NOT EXISTS "{ns}"',
    },
    "derby": {
        "id": "id BIGINT GENERATED ALWAYS AS IDENTITY PRIMARY KEY",
        "date_created": "date_created TIMESTAMP DEFAULT CURRENT_TIMESTAMP",
        "types": {"text": "CLOB", "double precision": "DOUBLE"},
        "create_schema": 'CREATE SCHEMA "{ns}"',
    },
}


def quote(name: str) -> str:
    return '"' + name.lower().replace('"', '""') + '"'


def create_schema_sql(namespace: str, dialect: str = "postgres") -> str:
    return DIALECTS[dialect]["create_schema"].format(ns=namespace.lower())


def create_table_sql(namespace: str, table: str, schema: T.StructType, dialect: str = "postgres") -> str:
    """CREATE TABLE IF NOT EXISTS with generated id and load time, then the input columns."""
    d = DIALECTS[dialect]
    cols = column_sql_types(schema)
    clash = [n for n, _ in cols if n in GENERATED_COLUMNS]
    if clash:
        raise ValueError(f"input columns collide with generated ones: {clash}")
    names = [n for n, _ in cols]
    if len(set(names)) != len(names):
        raise ValueError(f"input column names repeat after lower-casing: {names}")
    body = [d["id"], d["date_created"]] + [f"{quote(n)} {d['types'].get(t, t).upper()}" for n, t in cols]
    return f"CREATE TABLE IF NOT EXISTS {quote(namespace)}.{quote(table)} ({', '.join(body)})"


def connection_properties(driver: str | None = None) -> dict:
    """JDBC properties with user and password read from the environment."""
    props = {"user": os.environ.get(USER_ENV, ""), "password": os.environ.get(PASSWORD_ENV, "")}
    if driver:
        props["driver"] = driver
    return props


def execute(spark: SparkSession, url: str, statements: list[str], props: dict) -> None:
    """Run DDL statements on the driver through the JVM's JDBC driver, committing once."""
    jvm = spark._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    finally:
        conn.close()


def provision(spark: SparkSession, url: str, namespace: str, table: str, schema: T.StructType,
              dialect: str = "postgres", props: dict | None = None) -> None:
    """Create the schema (where the dialect has IF NOT EXISTS) and the table if missing."""
    props = props or connection_properties()
    statements = [create_table_sql(namespace, table, schema, dialect)]
    if dialect == "postgres":
        statements.insert(0, create_schema_sql(namespace, dialect))
    execute(spark, url, statements, props)


def append(df: DataFrame, url: str, namespace: str, table: str, props: dict | None = None,
           batch_size: int = 10_000) -> None:
    """Append rows by column name; the table fills id and date_created."""
    out = df.toDF(*[c.lower() for c in df.columns])
    out.write.option("batchsize", batch_size).jdbc(url, f"{namespace}.{table}", mode="append",
                                                   properties=props or connection_properties())


def read_by_id(spark: SparkSession, url: str, namespace: str, table: str, parts: int = 8,
               props: dict | None = None) -> DataFrame:
    """Read the table in ``parts`` parallel range scans on id; NULL ids land in the first part."""
    props = props or connection_properties()
    bounds = spark.read.jdbc(url, f"(SELECT min(id) AS lo, max(id) AS hi FROM {namespace}.{table}) b",
                             properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, f"{namespace}.{table}", properties=props)
    return spark.read.jdbc(url, f"{namespace}.{table}", column="id", lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=parts, properties=props)


BATCHES_TABLE = "load_batches"


def create_batches_sql(namespace: str) -> str:
    """The table recording which load batches a target has committed."""
    return (
        f"CREATE TABLE IF NOT EXISTS {quote(namespace)}.{quote(BATCHES_TABLE)} "
        f"(target VARCHAR(256) NOT NULL, batch VARCHAR(256) NOT NULL, PRIMARY KEY (target, batch))"
    )


def stage_table_name(table: str, batch: str) -> str:
    safe = "".join(ch if ch.isalnum() else "_" for ch in batch.lower())
    return f"{table.lower()}__stage__{safe}"


def commit_batch_sql(namespace: str, table: str, batch: str, columns: list[str]) -> list[str]:
    """Statements that move a staged batch into the target exactly once, in one transaction.

    The rows are copied only if the batch is not yet recorded; the record and
    the rows commit together, and the staging table is dropped afterwards.
    """
    ns, target, stage = quote(namespace), quote(table), quote(stage_table_name(table, batch))
    cols = ", ".join(quote(c) for c in columns)
    key = batch.replace("'", "''")
    name = table.lower().replace("'", "''")
    recorded = (
        f"SELECT 1 FROM {ns}.{quote(BATCHES_TABLE)} WHERE target = '{name}' AND batch = '{key}'"
    )
    return [
        f"INSERT INTO {ns}.{target} ({cols}) SELECT {cols} FROM {ns}.{stage} WHERE NOT EXISTS ({recorded})",
        f"INSERT INTO {ns}.{quote(BATCHES_TABLE)} (target, batch) SELECT '{name}', '{key}' "
        f"FROM (SELECT 1 AS one) AS t WHERE NOT EXISTS ({recorded})",
        f"DROP TABLE {ns}.{stage}",
    ]


def append_batch_once(df: DataFrame, url: str, namespace: str, table: str, batch: str,
                      props: dict | None = None) -> None:
    """Append ``df`` as batch ``batch`` so that a retried batch adds its rows once.

    Spark's JDBC writer commits per task, so the rows first go to a staging
    table (overwritten on a retry); one driver-side transaction then copies
    them into the target and records the batch id.
    """
    props = props or connection_properties()
    out = df.toDF(*[c.lower() for c in df.columns])
    out.write.jdbc(url, f"{namespace}.{stage_table_name(table, batch)}", mode="overwrite", properties=props)
    spark = df.sparkSession
    execute(spark, url, [create_batches_sql(namespace)], props)
    execute(spark, url, commit_batch_sql(namespace, table, batch, out.columns), props)
