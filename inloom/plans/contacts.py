"""Jobs over the contact target table and the schemas of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inloom.functions.sql_types import spark_type_name, sql_type
from inloom.operators import contacts as con
from inloom.session import run_folder
from inloom.sinks.tables import CONTACT_SCHEMA, TargetTable, copy_into
from inloom.sources.tables import read_table

INPUT_TABLES = (
    "topic_messages", "consumer_progress", "csv_sources", "csv_lines",
    "staged_lines", "contact_records", "employee_records",
)


def _contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contact_records")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any five rows of the contact target, all columns."""
    return con.preview(_contacts(spark, data_dir))


def record_serialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contact joined into one ';' line, NULL fields as ''."""
    return con.serialize(_contacts(spark, data_dir))


RECORD_SERIALIZE_SQL = """
SELECT id, concat_ws(';', coalesce(name, ''), coalesce(address, ''), coalesce(phone, ''), coalesce(email, '')) AS line
FROM contact_records
"""


def utf8_payload_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message key 'raw' and the joined contact record as UTF-8 bytes."""
    return con.encode_messages(_contacts(spark, data_dir))


UTF8_PAYLOAD_ENCODE_SQL = """
SELECT id, encode('raw') AS key,
       encode(concat_ws(';', coalesce(name, ''), coalesce(address, ''), coalesce(phone, ''), coalesce(email, ''))) AS value
FROM contact_records
"""


def contact_duplicate_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of contact rows equal in all four fields, with their copies and id range."""
    return con.duplicate_loads(_contacts(spark, data_dir))


CONTACT_DUPLICATE_LOADS_SQL = """
SELECT name, address, phone, email, count(*) AS copies, min(id) AS first_id, max(id) AS last_id
FROM contact_records GROUP BY name, address, phone, email HAVING count(*) > 1
"""


def contact_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per past load: time, rows, id range and rows repeating earlier rows."""
    return con.load_history(_contacts(spark, data_dir))


CONTACT_LOAD_HISTORY_SQL = """
WITH f AS (SELECT *, min(id) OVER (PARTITION BY name, address, phone, email) AS first_id FROM contact_records)
SELECT date_created, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
       count(*) FILTER (WHERE id > first_id) AS repeats
FROM f GROUP BY date_created
"""


def sql_type_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target SQL type of every column of the seven input tables (only schemas are read)."""
    rows = []
    for table in INPUT_TABLES:
        schema = read_table(spark, data_dir, table).schema
        for pos, field in enumerate(schema.fields, start=1):
            rows.append((table, pos, field.name.lower(), spark_type_name(field.dataType), sql_type(field.dataType)))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, spark_type string, sql_type string"
    )


def schema_differences(batch_schema, target_schema, ignore=("id", "date_created")) -> list[tuple[str, str]]:
    """(column_name, side) for each difference between a batch and a target, names lower-cased."""
    batch = {f.name.lower(): f.dataType for f in batch_schema.fields}
    target = {f.name.lower(): f.dataType for f in target_schema.fields if f.name.lower() not in ignore}
    diffs = []
    for name in sorted(set(batch) | set(target)):
        if name not in target:
            diffs.append((name, "batch_only"))
        elif name not in batch:
            diffs.append((name, "target_only"))
        elif batch[name] != target[name]:
            diffs.append((name, "type_mismatch"))
    return diffs


class SchemaConflict(ValueError):
    """Raised instead of appending a batch whose columns differ from the target's."""


def check_append(batch: DataFrame, target_schema) -> None:
    diffs = schema_differences(batch.schema, target_schema)
    if diffs:
        raise SchemaConflict(f"batch columns differ from the target: {diffs}")


def schema_conflict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the contact columns and the employee target; the append is refused."""
    batch = _contacts(spark, data_dir).select("name", "address", "phone", "email")
    target = read_table(spark, data_dir, "employee_records")
    diffs = schema_differences(batch.schema, target.schema)
    return spark.createDataFrame(diffs, "column_name string, side string")



SQL_TYPE_MAPPING_SQL = """
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, lower(column_name) AS column_name,
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'BLOB' THEN 'binary' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float'
                      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' ELSE lower(data_type) END AS spark_type,
       CASE data_type WHEN 'INTEGER' THEN 'integer' WHEN 'FLOAT' THEN 'real' WHEN 'DOUBLE' THEN 'double precision'
                      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp'
                      ELSE 'text' END AS sql_type
FROM information_schema.columns
WHERE table_name IN ('topic_messages', 'consumer_progress', 'csv_sources', 'csv_lines',
                     'staged_lines', 'contact_records', 'employee_records')
"""


def contact_master_merge(spark: SparkSession, data_dir: str, unmatched: TargetTable | None = None) -> DataFrame:
    """One master record per email; rows without an email go to the table ``unmatched``, replacing an earlier run's."""
    masters, without_email = con.master_records(_contacts(spark, data_dir))
    copy_into(without_email, unmatched or TargetTable(run_folder(spark, "masters"), "contacts", "unmatched"), CONTACT_SCHEMA, "unmatched")
    return masters


CONTACT_MASTER_MERGE_SQL = """
SELECT lower(trim(email, ' ')) AS email,
       arg_max(name, id) FILTER (WHERE trim(name, ' ') <> '') AS name,
       arg_max(address, id) FILTER (WHERE trim(address, ' ') <> '') AS address,
       arg_max(phone, id) FILTER (WHERE trim(phone, ' ') <> '') AS phone,
       count(*) AS row_count, min(id) AS first_id, max(id) AS last_id
FROM contact_records WHERE trim(email, ' ') <> '' GROUP BY 1
"""
