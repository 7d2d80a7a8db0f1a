"""Web archives (WARC 1.1): writing pages as records, and reading them back whole.

Payloads are written once: later copies become revisit records. Bodies use
chunked transfer framing, and records over a size limit continue in further
records. The reader undoes all of that: it groups continuation records by the
record they belong to, orders them by segment number, checks the total length
and decodes the framing.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inloom.llm.steps import saved

VERSION = b"WARC/1.1\r\n"
BETWEEN = b"\r\n\r\n" + VERSION  # the end of one record and the first line of the next
CHUNK_BYTES = 16 << 10
SEGMENT_BYTES = 64 << 10
REVISIT_BYTES = 100
_ESCAPED = {c: f"%{c:02X}" for c in (*range(0x21), 0x7F)}


def first_copies(pages: DataFrame, min_bytes: int = REVISIT_BYTES) -> DataFrame:
    """``id, refers_to, digest`` of pages (``id, payload``) whose payload a page with a smaller id has too.

    Payloads below ``min_bytes`` are never referred to.
    """
    digests = pages.select("id", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("n")).filter(F.col("n") >= min_bytes)
    first = digests.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("copies")).filter("copies > 1")
    return digests.join(first, "digest").filter("id != refers_to").select("id", "refers_to", "digest").distinct()


def _record_id(page_id: object, digest: str, copy: int = 1) -> str:
    """A name that no other record of the archives has: ``copy`` counts pages of one id and payload."""
    return "<urn:page:" + ":".join([*([] if page_id is None else [quote(str(page_id), safe="")]), digest, str(copy)]) + ">"


def _records(date: str, segment_bytes: int):
    def chunked(payload: bytes) -> bytes:
        cuts = range(0, len(payload), CHUNK_BYTES)
        return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in (payload[at : at + CHUNK_BYTES] for at in cuts)) + b"0\r\n\r\n"

    def record(block: bytes, **headers: object) -> bytes:
        lines = [f"WARC-{k.replace('_', '-')}: {v}" for k, v in headers.items() if v is not None]
        head = "\r\n".join([*lines, "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"])
        return VERSION + head.encode() + b"\r\n\r\n" + block + b"\r\n\r"  # the writer ends each row with the last line feed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.to_pylist():
                name = _record_id(page["id"], page["digest"], page["copy"])
                about = {"Page_ID": None if page["id"] is None else quote(str(page["id"]), safe=""), "Target_URI": page["url"] and page["url"].translate(_ESCAPED), "Date": date}
                if page["refers_to"] is not None:
                    rows = [record(b"HTTP/1.1 200 OK\r\n\r\n", Type="revisit", Record_ID=name, **about, Refers_To=_record_id(page["refers_to"], page["digest"]),
                                   Payload_Digest=f"sha256:{page['digest']}",
                                   Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
                else:
                    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(page["payload"])
                    parts = [block[at : at + segment_bytes] for at in range(0, len(block), segment_bytes)]
                    rows = [record(parts[0], Type="response", Record_ID=name, **about, Payload_Digest=f"sha256:{page['digest']}", Segment_Number=1 if parts[1:] else None)]
                    rows += [record(part, Type="continuation", Record_ID=f"{name[:-1]}:{k}>", Date=date, Segment_Origin_ID=name, Segment_Number=k,
                                    Segment_Total_Length=len(block) if k == len(parts) else None) for k, part in enumerate(parts[1:], 2)]
                yield pa.record_batch([pa.array(rows, pa.binary())], names=["record"])

    return run


def write_archives(pages: DataFrame, folder: str, date: str = "2026-03-01T00:00:00Z", segment_bytes: int = SEGMENT_BYTES,
                   min_revisit_bytes: int = REVISIT_BYTES, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write one response or revisit record per page as gzipped archives in ``folder``, which must be new.

    A page whose payload, of at least ``min_revisit_bytes``, a page with a smaller id
    has too becomes a revisit of it. Null payloads count as empty; control
    characters and spaces in urls are percent-encoded; a page without url has no
    target header. The page id has a header of its own, which pages without id
    lack; those are always responses. Ids may repeat: each row gives a record
    with its own name. Other columns are not read.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    same = Window.partitionBy("id", "digest").orderBy("url")
    numbered = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("copy", F.row_number().over(same))
    decided = numbered.join(first_copies(rows, min_revisit_bytes), ["id", "digest"], "left")
    decided = decided.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
    records = decided.mapInArrow(_records(date, segment_bytes), "record binary")
    records.select(F.col("record").cast("string")).write.option("compression", "gzip").text(folder)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Header fields and block of each record. A block that holds the text between records is put together by its length."""
    names = ["warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to", "warc-page-id", "warc-segment-origin-id", "warc-segment-number", "warc-segment-total-length"]
    rest = b""
    for batch in batches:
        found: list[tuple] = []
        for text in batch.column(0).to_pylist():
            text = rest + BETWEEN + text if rest else text.removeprefix(VERSION)
            while text is not None:
                head, _, block = text.partition(b"\r\n\r\n")
                fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))}
                length = int(fields.get("content-length") or 0)
                rest = text if len(block) < length else b""
                if not rest and "warc-record-id" in fields:
                    number, total = (int(fields[n]) if n in fields else None for n in names[6:])
                    if "warc-page-id" in fields:
                        fields["warc-page-id"] = unquote(fields["warc-page-id"])
                    found.append((*(fields.get(n) for n in names[:6]), number, total, block[:length]))
                after = block[length:]
                text = after.removeprefix(BETWEEN) if after.startswith(BETWEEN) else None
        kinds = [*[pa.string()] * 6, pa.int32(), pa.int64(), pa.binary()]
        columns = zip(*found) if found else [[]] * 9
        yield pa.record_batch([pa.array(list(c), k) for c, k in zip(columns, kinds)],
                              names=["record_id", "type", "target_uri", "refers_to", "page_id", "origin_id", "number", "total", "block"])


def http_payload(block: bytes) -> bytes | None:
    """The body of an HTTP response, with chunked framing taken off; None when it is cut short."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    chunks, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        if end < 0:
            return None
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(chunks)
        chunks.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2
        if at > len(body):
            return None


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = [None if block is None else http_payload(block) for block in batch.column(5).to_pylist()]
        yield pa.record_batch([*batch.columns[:5], pa.array(payloads, pa.binary())], names=["record_id", "type", "target_uri", "refers_to", "page_id", "payload"])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of gzipped archives: ``record_id, type, target_uri, refers_to, page_id, payload``.

    Segmented records come back as one. The payload is null when segments are
    missing, their length is not the stated total, or the framing is cut
    short; a revisit's payload is empty. Records without record id are skipped;
    ``page_id`` is null in records that do not name a page.
    """
    lines = spark.read.option("lineSep", BETWEEN.decode()).text(folder).select(F.col("value").cast("binary"))
    records = lines.mapInArrow(
        _parse, "record_id string, type string, target_uri string, refers_to string, page_id string, origin_id string, number int, total bigint, block binary")
    about = ["type", "target_uri", "refers_to", "page_id"]
    segments = records.filter("number is not null").groupBy(F.coalesce("origin_id", "record_id").alias("record_id")).agg(
        *[F.max(F.when(F.col("number") == 1, F.col(c))).alias(c) for c in about], F.max("total").alias("total"),
        F.array_sort(F.collect_set(F.struct("number", "block"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda whole, part: F.concat(whole, part["block"]))
    complete = (F.element_at("parts", -1)["number"] == F.size("parts")) & (F.octet_length("block") == F.col("total"))
    segments = segments.withColumn("block", joined).select("record_id", *about, F.when(complete, F.col("block")).alias("block"))
    whole = records.filter("number is null").select("record_id", *about, "block")
    return whole.unionByName(segments).mapInArrow(_decode, "record_id string, type string, target_uri string, refers_to string, page_id string, payload binary")


def archive_report(spark: SparkSession, folder: str, id_type: str = "bigint", id_col: str = "page_id") -> DataFrame:
    """What archives written by ``write_archives`` hold for each page, revisits resolved to the payload they refer to."""
    records = saved(read_archives(spark, folder).select(
        "record_id", F.col("page_id").try_cast(id_type).alias(id_col), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), F.col("type").alias("record_type"), F.col("refers_to").alias("first_record")), "archived-records")
    responses = records.filter("record_type = 'response'")
    known = responses.select(F.col("record_id").alias("first_record"), F.col(id_col).alias("refers_to"), "payload_bytes", "payload_digest")
    revisits = records.filter("record_type = 'revisit'").select(id_col, "record_type", "first_record").join(known, "first_record", "left")
    columns = [id_col, "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.withColumn("refers_to", F.lit(None).cast(id_type)).select(columns).unionByName(revisits.select(columns))
