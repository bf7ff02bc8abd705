"""Web archives: writing captures as WARC files and assembling them again.

A capture is a transaction of three records: the request, the response (or a
revisit record, where an identical payload is archived as the response of
another capture) and metadata. Request and metadata name the response's record
id in ``WARC-Concurrent-To``; reading brings the three together by that id and
gives one nested row per capture.

Files are written compressed by Spark's text writer, one record per row, so a task
that fails or runs twice leaves no stray records. Record ids derive from the page
id, so writing again gives the same archive. Pages that share an id, or have none,
are numbered first.
"""

from __future__ import annotations

import base64
import gzip
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.tables import map_rows, stored

FILE_BYTES = 1 << 25  # about the payload bytes of one file
_RECORD_END = "\r\n\r\n"


def base32_sha1(data: Column) -> Column:
    """SHA-1 of binary data in upper-case base 32 (A-Z, 2-7), as payload digests are written."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(kind: str, page: str) -> Column:
    h = F.md5(F.concat_ws(":", F.lit(kind), F.col(f"{page}.page_id").cast("string"), F.col(f"{page}.copy").cast("string")))
    parts = [F.substring(h, start, n) for start, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(fields: list[tuple[str, Column | str]], block: Column) -> Column:
    """A record's text: the named fields that are not null, the block's length, and the block."""
    lines = [F.concat(F.lit(name + ": "), value if isinstance(value, Column) else F.lit(value)) for name, value in fields]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, length), F.lit("\r\n\r\n"), block)


def _numbered(pages: DataFrame) -> DataFrame:
    """``pages`` with ``page``, the page id and a number that tells pages of one id or without id apart (null for all others)."""
    repeated = stored(pages.groupBy("page_id").count().where("count > 1 or page_id is null").select(F.col("page_id").alias("id")),
                      "repeated-page-ids")
    same = pages["page_id"].eqNullSafe(repeated["id"])
    alone = pages.join(repeated, same, "left_anti").withColumn("copy", F.lit(None).cast("long"))
    copies = stored(pages.join(repeated, same, "left_semi").withColumn("copy", F.monotonically_increasing_id()), "repeated-pages")
    return alone.union(copies).withColumn("page", F.struct("page_id", "copy")).drop("copy")


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages (page_id, url, html)`` as WARC files into the new folder ``path``.

    The payload is the html in UTF-8; a null html is an empty payload. Of the
    pages with equal payloads of at least ``least_revisit_bytes`` bytes, the one
    with the largest page_id is stored as response and the others as revisits
    of it. Every row is one capture, also where rows repeat a page_id or have none.
    A null url is left out of the records, and line breaks in a url are dropped.
    ``date`` is the capture time written into all records. An empty table gives an
    empty archive.
    """
    pages = pages.select("page_id", F.translate("url", "\r\n", "").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    pages = _numbered(pages).withColumn("digest", base32_sha1(F.col("html").cast("binary")))
    # Only the originals of repeated payloads are kept, so Spark sees how few they are and need not shuffle all pages.
    originals = stored(pages.where(F.octet_length("html") >= least_revisit_bytes).groupBy("digest")
                       .agg(F.max("page").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    mean_bytes = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    pages = pages.join(originals, "digest", "left")
    revisit = F.col("page") < F.col("original")
    url, digest = F.col("url"), F.concat(F.lit("sha1:"), F.col("digest"))
    response_id = _record_id("response", "page")
    host = F.regexp_extract("url", "^[a-z]+://([^/?#]*)", 1)
    target = F.regexp_replace("url", "^[a-z]+://[^/?#]*", "")
    request = F.concat(F.lit("GET "), F.when(target.startswith("/"), target).otherwise(F.concat(F.lit("/"), target)),
                       F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n"))
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))

    def fields(kind, record_id, *more):
        return [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Date", date), ("WARC-Target-URI", url), *more]

    records = F.array(
        _record(fields("request", _record_id("request", "page"), ("WARC-Concurrent-To", response_id),
                       ("Content-Type", "application/http; msgtype=request")), F.coalesce(request, F.lit(""))),
        F.when(revisit, _record(fields(
            "revisit", response_id, ("WARC-Refers-To", _record_id("response", "original")),
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ("WARC-Payload-Digest", digest), ("Content-Type", "application/http; msgtype=response")), head))
        .otherwise(_record(fields("response", response_id, ("WARC-Payload-Digest", digest),
                                  ("Content-Type", "application/http; msgtype=response")), F.concat(head, F.col("html")))),
        _record(fields("metadata", _record_id("metadata", "page"), ("WARC-Concurrent-To", response_id),
                       ("Content-Type", "application/warc-fields")),
                F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n"))))
    (pages.select(F.explode(records).alias("value")).write.option("lineSep", _RECORD_END)
     .option("maxRecordsPerFile", 3 * (1 + int(FILE_BYTES / (mean_bytes + 1000)))).option("compression", "gzip").text(path))


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.split(b":", 1) for line in lines.split(b"\r\n") if b":" in line)
    return {name.decode().strip().lower(): value.decode().strip() for name, value in pairs}


def parse_records(data: bytes):
    """``(fields, block)`` of every record of a WARC file, compressed or not."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    start = 0
    while start < len(data):
        end = data.index(b"\r\n\r\n", start)
        fields = _fields(data[start:end])
        block = end + 4
        start = block + int(fields["content-length"])
        yield fields, data[block:start]
        start += len(_RECORD_END)


def _parse(with_payload: bool):
    def run(rows):
        for (content,) in rows:
            for fields, block in parse_records(content):
                kind = fields["warc-type"]
                head, _, payload = block.partition(b"\r\n\r\n") if kind != "metadata" else (block, b"", b"")
                size = digest = None
                if kind == "response":
                    size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                elif kind == "revisit":
                    size = int(_fields(head)["content-length"])
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                yield (fields.get("warc-concurrent-to", fields["warc-record-id"]), kind, fields.get("warc-target-uri"),
                       fields.get("warc-refers-to"), size, digest, head.decode(),
                       payload if with_payload and kind == "response" else None)
    return run


def read_captures(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per capture in the WARC files below ``path``.

    ``capture_id`` is the response's record id. ``response`` has ``type``
    (response or revisit), ``uri``, ``refers_to`` (the record id a revisit
    stands for), ``payload_bytes``, ``payload_digest``, ``head`` and ``payload``
    (null for revisits); size and digest are those of the full payload, and for
    responses are computed from what was read. ``request`` and ``metadata`` have
    their text, or are null where the archive lacks the record.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    records = map_rows(files, _parse(with_payload),
                       "capture_id string, type string, uri string, refers_to string, payload_bytes long, "
                       "payload_digest string, head string, payload binary", rows_per_batch=500)
    response = F.struct("type", "uri", "refers_to", "payload_bytes", "payload_digest", "head", "payload")
    return records.groupBy("capture_id").agg(
        F.first(F.when(F.col("type").isin("response", "revisit"), response), True).alias("response"),
        F.first(F.when(F.col("type") == "request", F.col("head")), True).alias("request"),
        F.first(F.when(F.col("type") == "metadata", F.col("head")), True).alias("metadata"))


def capture_digests(captures: DataFrame) -> DataFrame:
    """Per capture its page id, the size and digest of its payload, and the page that a revisit refers to."""
    captures = captures.select(
        "capture_id", F.regexp_extract("metadata", r"page-id: (-?\d+)", 1).try_cast("long").alias("page_id"), "response.*")
    revisits = captures.where("refers_to is not null").select("refers_to").distinct()
    originals = (captures.select("capture_id", F.col("page_id").alias("original"))
                 .join(revisits, F.col("capture_id") == F.col("refers_to"), "left_semi")
                 .withColumnRenamed("capture_id", "refers_to"))
    return captures.join(originals, "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), F.col("original").alias("refers_to"))
