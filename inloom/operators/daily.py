"""Reports with one row per day: what the pipelines moved, and who worked where."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inloom.operators.messages import STATUS_REJECTED, classify, dedup_redeliveries

COUNTS = ("messages", "rejected", "staged", "contacts_loaded", "fetches", "failed_fetches", "employees_loaded")


def day_of(df: DataFrame, column: str) -> Column:
    """UTC date of a timestamp, plain date of one without time zone, in any session time zone."""
    if isinstance(df.schema[column].dataType, T.TimestampNTZType):
        return F.col(column).cast("date")
    return F.date_from_unix_date(F.floor(F.unix_micros(column) / F.lit(86_400_000_000)).cast("int"))


def daily_report(messages: DataFrame, staged: DataFrame, contacts: DataFrame, fetches: DataFrame, employees: DataFrame) -> DataFrame:
    """Counts of both pipelines by day; rows without a time count in no day.

    Each table shrinks to a row per day before the counts meet.
    """
    failed = F.col("http_status").isNull() | (F.col("http_status") != 200)

    def by_day(df: DataFrame, time: str, **counts: Column) -> DataFrame:
        return df.groupBy(day_of(df, time).alias("day")).agg(*[F.count_if(c).alias(name) for name, c in counts.items()])

    every = F.lit(True)
    parts = [
        by_day(classify(dedup_redeliveries(messages)), "timestamp", messages=every, rejected=F.col("status") == STATUS_REJECTED),
        by_day(staged, "staged_at", staged=every),
        by_day(contacts, "date_created", contacts_loaded=every),
        by_day(fetches, "requested_at", fetches=every, failed_fetches=failed),
        by_day(employees, "date_created", employees_loaded=every),
    ]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    return together.filter("day is not null").groupBy("day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS])


def payroll_by_day(versions: DataFrame) -> DataFrame:
    """Headcount, payroll, arrivals and departures of each department on each day, from employees' versions.

    An employee counts with the version that holds at the day's end. Only days
    on which someone's version changes are worked out, as differences to the
    day before; running sums per department and copies of quiet days fill the rest.
    """
    days = versions.withColumn("day", day_of(versions, "valid_from")).filter("day is not null")
    last_day = days.agg(F.max("day")).scalar()
    held = days.groupBy("employee_id", "day").agg(F.max(F.struct("version_no", "department_id", "salary")).alias("now"))
    before = F.lag("now").over(Window.partitionBy("employee_id").orderBy("day"))
    held = held.withColumn("before", before)
    moved = (F.col("before").isNull() | ~F.col("now.department_id").eqNullSafe(F.col("before.department_id"))).cast("long")

    def change(side: str, sign: int) -> Column:
        return F.struct(
            F.col(f"{side}.department_id").alias("department_id"), F.lit(sign).cast("long").alias("heads"),
            (sign * F.coalesce(f"{side}.salary", F.lit(0.0))).alias("pay"),
            (moved if sign > 0 else F.lit(0).cast("long")).alias("joined"), (moved if sign < 0 else F.lit(0).cast("long")).alias("departed"))

    changes = held.select("day", F.explode(F.when(F.col("before").isNull(), F.array(change("now", 1))).otherwise(
        F.array(change("now", 1), change("before", -1)))).alias("c")).select("day", "c.*")
    daily = changes.groupBy("department_id", "day").agg(*[F.sum(c).alias(c) for c in ("heads", "pay", "joined", "departed")])
    along = Window.partitionBy("department_id").orderBy("day")
    daily = daily.select("department_id", "day", F.sum("heads").over(along).alias("headcount"), F.sum("pay").over(along).alias("pay"),
                         "joined", "departed", F.lead("day").over(along).alias("next_day"))
    until = F.coalesce(F.date_sub("next_day", 1), last_day)
    filled = daily.withColumn("on_day", F.explode(F.sequence("day", until)))
    changed = F.col("on_day") == F.col("day")
    return filled.select(
        F.col("on_day").alias("day"), "department_id", "headcount", F.when(F.col("headcount") > 0, F.round("pay", 6)).otherwise(0.0).alias("payroll"),
        F.when(changed, F.col("joined")).otherwise(0).alias("joined"), F.when(changed, F.col("departed")).otherwise(0).alias("departed"),
    ).filter("headcount > 0 or departed > 0")
