"""Staging folders of delimited record lines.

A staging folder only grows: each write adds new files and never rewrites an
existing one. A write may tag its lines with a staging file id, which becomes
a ``file_id=<id>`` folder, so readers can tell files apart and mark them
consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_lines(lines: DataFrame, folder: str, order_cols: list[str] | None = None,
                 file_id: int | str | None = None, replace_file: bool = False) -> None:
    """Append column ``line`` as UTF-8 text, one line per row (each ended by LF).

    With ``order_cols`` the lines are range-partitioned and sorted, so the part
    files, taken in name order, hold the lines in that order. With
    ``replace_file`` the staging file ``file_id`` is written anew (a rerun of
    the same run replaces its own file); other files are never touched.
    """
    out = lines
    if order_cols:
        out = out.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    if file_id is None:
        out.select("line").write.mode("append").text(folder)
    else:
        writer = out.select("line", F.lit(file_id).alias("file_id")).write.partitionBy("file_id")
        if replace_file:
            writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        else:
            writer = writer.mode("append")
        writer.text(folder)
