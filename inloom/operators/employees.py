"""Reports over the employee target table (id, date_created and the 11 export columns)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inloom.functions.csv_fields import EMPLOYEE_COLUMNS

PREVIEW_COLUMNS = ("first_name", "last_name", "hire_date", "job_id")


def select_columns(employees: DataFrame, columns=PREVIEW_COLUMNS) -> DataFrame:
    return employees.select(*columns)


def preview(employees: DataFrame, n: int = 5, columns=PREVIEW_COLUMNS) -> DataFrame:
    """The rows with the ``n`` lowest ids: a top-k (each task keeps n rows, then one merge)."""
    return employees.orderBy("id").limit(n).select(*columns)


def duplicate_loads(employees: DataFrame) -> DataFrame:
    """Employees held by more than one row: copies, id range, distinct versions of the data.

    Distinct versions compare the 11 columns as one struct, so NULL equals
    NULL. Spark plans the distinct count in two aggregation levels, first by
    (employee_id, version), so a hot employee_id is pre-aggregated per task.
    """
    version = F.struct(*EMPLOYEE_COLUMNS)
    return (
        employees.filter(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.count_distinct(version).alias("versions"),
        )
        .filter(F.col("copies") > 1)
    )
