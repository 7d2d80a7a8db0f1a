"""Jobs over the employee target table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inloom.operators import employees as emp
from inloom.sources.tables import read_table


def _employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employee_records")


def column_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """first_name, last_name, hire_date, job_id of every row (only these columns are read)."""
    return emp.select_columns(_employees(spark, data_dir))


COLUMN_SELECTION_SQL = "SELECT first_name, last_name, hire_date, job_id FROM employee_records"


def employee_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample query: four columns of the five employees with the lowest ids."""
    return emp.preview(_employees(spark, data_dir))


EMPLOYEE_PREVIEW_SQL = """
SELECT first_name, last_name, hire_date, job_id FROM employee_records ORDER BY id LIMIT 5
"""


def employee_duplicate_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees loaded more than once: copies, id range and distinct versions."""
    return emp.duplicate_loads(_employees(spark, data_dir))


EMPLOYEE_DUPLICATE_LOADS_SQL = """
SELECT employee_id, count(*) AS copies, min(id) AS first_id, max(id) AS last_id,
       count(DISTINCT (employee_id, first_name, last_name, email, phone_number, hire_date, job_id,
                       salary, commission_pct, manager_id, department_id)) AS versions
FROM employee_records WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) > 1
"""


def scan_by_id_ranges(df: DataFrame, parts: int = 8, id_col: str = "id") -> DataFrame:
    """Read a table in ``parts`` parallel parts by ranges of id, every row exactly once.

    Bounds are approximate quantiles of the ids, so parts stay balanced
    whatever the gaps and skew; the first part is open below and also takes
    NULL ids, the last is open above. Each part is its own filtered scan, so
    the range predicate reaches the source (Parquet row groups, or a JDBC
    WHERE clause).
    """
    probs = [i / parts for i in range(1, parts)]
    bounds = df.agg(F.percentile_approx(id_col, probs, 10_000)).first()[0] or []
    cuts = sorted(set(bounds))
    c = F.col(id_col)
    if not cuts:
        return df
    pieces = [df.filter(c.isNull() | (c < F.lit(cuts[0])))]
    for lo, hi in zip(cuts, cuts[1:]):
        pieces.append(df.filter((c >= F.lit(lo)) & (c < F.lit(hi))))
    pieces.append(df.filter(c >= F.lit(cuts[-1])))
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionAll(p)
    return out


def target_table_scan(spark: SparkSession, data_dir: str, parts: int = 8) -> DataFrame:
    """All rows of the employee target, read in parallel parts split on id."""
    return scan_by_id_ranges(_employees(spark, data_dir), parts)


TARGET_TABLE_SCAN_SQL = "SELECT * FROM employee_records"
