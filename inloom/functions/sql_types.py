"""Target SQL types for Spark column types.

A created target table types each input column by this table; every type it
does not name is stored as text.
"""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark type -> SQL type used in CREATE TABLE; anything else is text.
SQL_TYPE_BY_SPARK = {
    "int": "integer",
    "float": "real",
    "double": "double precision",
    "timestamp": "timestamp",
    "timestamp_ntz": "timestamp",
}
FALLBACK_SQL_TYPE = "text"


def spark_type_name(data_type: T.DataType) -> str:
    """Spark SQL name of a type, e.g. 'bigint', 'timestamp_ntz', 'array<string>'."""
    return data_type.simpleString()


def sql_type(data_type: T.DataType) -> str:
    return SQL_TYPE_BY_SPARK.get(spark_type_name(data_type), FALLBACK_SQL_TYPE)


def column_sql_types(schema: T.StructType) -> list[tuple[str, str]]:
    """(lower-cased name, SQL type) per column, in schema order."""
    return [(f.name.lower(), sql_type(f.dataType)) for f in schema.fields]


def conform(df):
    """Cast every column the target would store as text to string; mapped types stay as they are."""
    return df.select(*[
        F.col(f.name) if sql_type(f.dataType) != FALLBACK_SQL_TYPE or isinstance(f.dataType, T.StringType)
        else F.col(f.name).cast("string").alias(f.name)
        for f in df.schema.fields
    ])
