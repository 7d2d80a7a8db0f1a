"""Watching a staging folder: each new staging file is loaded once into the contact target.

The text file source remembers which files it has processed in its
checkpoint, so a restart skips committed files and picks up files added
later. A micro-batch holds whole files; line numbers are restored per file
(:func:`inloom.sources.text.number_lines`). Lines with at least four fields
load, shorter ones go to a rejects table. Writes are committed by batch id,
so a retried batch adds its rows once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inloom.functions.records import ARITY_AT_LEAST, CONTACT_FIELDS, arity_ok, field_count
from inloom.operators.ids import assign_ids, load_time_column, utc_now
from inloom.plans.loads import contact_rows, loadable
from inloom.sinks.id_ranges import IdRanges
from inloom.sinks.tables import CONTACT_SCHEMA, TargetTable
from inloom.sources.text import number_lines, partition_value
from inloom.streaming.batches import read_batches, write_batch

STAGED_LOADED_SCHEMA = (
    "file_id bigint, line_no bigint, id bigint, date_created timestamp_ntz, "
    "name string, address string, phone string, email string"
)


def read_staging_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None,
                        archive_dir: str | None = None, bytes_per_batch: int | None = None) -> DataFrame:
    """New staging files as a stream of lines with their file path and block.

    Staging files are small and a micro-batch has fixed costs, so a backlog of
    many files is better cut by ``bytes_per_batch`` than by ``files_per_batch``.
    """
    reader = spark.readStream.format("text")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.load(folder).select(
        "value", F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
    )


@dataclass
class StagingFileLoad:
    """``foreachBatch`` function loading whole staging files into ``target``."""

    target: TargetTable
    state: str
    first_id: int = 0
    name: str = "staging-stream"  # differs between streams that load one target

    def path(self, name: str) -> str:
        return f"{self.state.rstrip('/')}/{name}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        key = f"{self.name}-{batch_id:012d}"
        batch = batch.persist()  # line numbers, ids and rejects take several passes, and each would open all files
        try:
            lines = number_lines(batch, partition_value("file_path", "file_id")).select(
                F.col("file").cast("bigint").alias("file_id"), "line_no", "line"
            )
            good = contact_rows(loadable(lines))
            loaded = (
                assign_ids(good, ["file_id", "line_no"], lambda rows: IdRanges(self.target).reserve(spark, key, rows, self.first_id))
                .select("file_id", "line_no", "id", load_time_column(utc_now()).alias("date_created"), *CONTACT_FIELDS)
                .checkpoint(eager=True)
            )
            self.target.append(loaded, batch=key)
            write_batch(loaded, self.path("loaded"), batch_id)
            write_batch(lines.filter(~arity_ok(field_count("line"), 4, ARITY_AT_LEAST)), self.path("rejects"), batch_id)
        finally:
            batch.unpersist()


def run_staging_stream(stream: DataFrame, load: StagingFileLoad, checkpoint: str) -> None:
    """Process every staging file available now, then stop (creating the target if missing)."""
    load.target.create_if_missing(stream.sparkSession, CONTACT_SCHEMA)
    query: StreamingQuery = (
        stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def staged_loaded_rows(spark: SparkSession, load: StagingFileLoad) -> DataFrame:
    return read_batches(spark, load.path("loaded"), STAGED_LOADED_SCHEMA).drop("batch_id")
