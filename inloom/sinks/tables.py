"""Target tables on shared storage.

A target table is a Parquet folder ``<root>/<namespace>/<table>`` partitioned
by ``load_batch``. Its declared schema is stored beside the data when the
table is created, so an empty table still has columns. Every append writes one
``load_batch`` partition and replaces only that partition, so writing the same
batch again (a retried micro-batch, a rerun after a crash) leaves its rows in
the table once, while different batches only add rows.

For a JDBC database, :mod:`inloom.sinks.jdbc` renders the same provisioning
as DDL and appends through Spark's JDBC writer.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "load_batch"
SCHEMA_FILE = "_table_schema"
NAMESPACE_FILE = "_namespace"

CONTACT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date_created", T.TimestampNTZType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("email", T.StringType()),
])

EMPLOYEE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date_created", T.TimestampNTZType()),
    T.StructField("employee_id", T.IntegerType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("hire_date", T.StringType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("salary", T.DoubleType()),
    T.StructField("commission_pct", T.StringType()),
    T.StructField("manager_id", T.StringType()),
    T.StructField("department_id", T.IntegerType()),
])


def _missing(exc: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc)


@dataclass(frozen=True)
class TargetTable:
    root: str
    namespace: str
    table: str

    @property
    def namespace_path(self) -> str:
        return f"{self.root.rstrip('/')}/{self.namespace}"

    @property
    def path(self) -> str:
        return f"{self.namespace_path}/{self.table}"

    def ensure_namespace(self, spark: SparkSession) -> None:
        """Create the namespace if it is missing (an existing one is left as it is)."""
        spark.createDataFrame([(self.namespace,)], "name string").coalesce(1) \
            .write.mode("ignore").text(f"{self.namespace_path}/{NAMESPACE_FILE}")

    def exists(self, spark: SparkSession) -> bool:
        try:
            spark.read.text(f"{self.path}/{SCHEMA_FILE}").limit(1).collect()
            return True
        except AnalysisException as exc:
            if _missing(exc):
                return False
            raise

    def create_if_missing(self, spark: SparkSession, schema: T.StructType) -> bool:
        """Create the table with ``schema`` unless it exists; True when it was created."""
        if self.exists(spark):
            return False
        self.ensure_namespace(spark)
        spark.createDataFrame([(schema.json(),)], "schema string").coalesce(1) \
            .write.mode("ignore").text(f"{self.path}/{SCHEMA_FILE}")
        return True

    def schema(self, spark: SparkSession) -> T.StructType:
        text = spark.read.text(f"{self.path}/{SCHEMA_FILE}").first()[0]
        return T.StructType.fromJson(json.loads(text))

    def read(self, spark: SparkSession, with_batch: bool = False) -> DataFrame:
        """The table's rows in declared columns (plus ``load_batch`` when asked)."""
        schema = self.schema(spark)
        full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.StringType())])
        df = spark.read.schema(full).option("basePath", self.path).parquet(self.path)
        cols = [f.name for f in schema.fields] + ([BATCH_COLUMN] if with_batch else [])
        return df.select(*cols)

    def append(self, df: DataFrame, batch: str | None = None, schema: T.StructType | None = None) -> str:
        """Write ``df`` as batch ``batch`` (new if None), replacing an earlier write of it.

        Columns are matched by name and cast to the declared types (``schema``
        when the caller already knows it).
        """
        spark = df.sparkSession
        schema = schema or self.schema(spark)
        given = {c.lower() for c in df.columns}
        declared = {f.name.lower() for f in schema.fields}
        if not declared <= given:
            raise ValueError(f"batch lacks target columns {sorted(declared - given)}; nothing appended")
        batch = batch or uuid.uuid4().hex
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        out.write.mode("overwrite").option("compression", "zstd").parquet(f"{self.path}/{BATCH_COLUMN}={batch}")
        return batch

    def batches(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, with_batch=True).select(BATCH_COLUMN).distinct()


def copy_into(source: DataFrame, target: TargetTable, schema: T.StructType, batch: str = "initial") -> None:
    """Create ``target`` and fill it with ``source`` (used to seed a target from existing rows)."""
    target.create_if_missing(source.sparkSession, schema)
    target.append(source, batch)
