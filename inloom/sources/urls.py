"""Fetching export URLs on the executors.

A table of URLs (one row per fetch request) is turned into the two tables the
export jobs read: fetches (source_id, url, requested_at, http_status) and
lines (source_id, line_no, line). Each task fetches the URLs of its partition,
so many URLs are fetched in parallel and nothing passes through the driver.
A failed request yields its status (or NULL when no reply came) and no lines.
"""

from __future__ import annotations

import datetime as dt
import sys
import urllib.error
import urllib.request

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The functions of this module run in Python workers. Shipping them by value lets a job
# run where the package is importable on the driver only, e.g. not installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_SCHEMA = "source_id bigint, url string, requested_at timestamp_ntz, http_status int, line_no int, line string"


def _fetch_one(url: str, timeout: float) -> tuple[int | None, list[str]]:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as reply:
            status = getattr(reply, "status", None) or 200
            body = reply.read().decode("utf-8", errors="strict")
    except urllib.error.HTTPError as exc:
        return exc.code, []
    except (urllib.error.URLError, OSError, UnicodeDecodeError):
        return None, []
    lines = body.split("\n")
    if lines and lines[-1] == "":
        lines.pop()  # a final line feed ends the last line
    return status, lines


def _fetcher(timeout: float):
    def fetch(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                requested_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                status, lines = _fetch_one(row.url, timeout)
                if not lines:
                    out.append((row.source_id, row.url, requested_at, status, None, None))
                out.extend((row.source_id, row.url, requested_at, status, i + 1, ln) for i, ln in enumerate(lines))
            yield pd.DataFrame(out, columns=["source_id", "url", "requested_at", "http_status", "line_no", "line"])
    return fetch


def fetch_urls(requests: DataFrame, timeout: float = 30.0) -> tuple[DataFrame, DataFrame]:
    """(fetches, lines) for a table of (source_id, url); each line keeps a trailing CR if it had one."""
    fetched = requests.select("source_id", "url").mapInPandas(_fetcher(timeout), FETCH_SCHEMA)
    fetches = fetched.groupBy("source_id", "url").agg(
        F.min("requested_at").alias("requested_at"), F.max("http_status").alias("http_status")
    )
    lines = fetched.filter(F.col("line_no").isNotNull()).select("source_id", "line_no", "line")
    return fetches, lines
