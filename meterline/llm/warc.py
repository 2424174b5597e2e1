"""Web archives (WARC 1.1): writing pages and reading them back.

A page is a ``response`` record holding an HTTP answer with chunked framing, or
a ``revisit`` of an earlier page with the same payload. Long answers are cut into
segments: the first in the response record, the others in ``continuation``
records. Reading joins segments by the record they continue, in the order of
their numbers, checks the total length and undoes the chunks.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.tables import stored

SEGMENT_CHARS = 64_000
END = "\r\n\r\n"
FIELDS = ["record_type", "record_id", "page_id", "url", "refers_to", "payload_digest", "payload_bytes", "payload"]
SCHEMA = "record_type string, record_id string, page_id long, url string, refers_to long, payload_digest string, payload_bytes long, payload binary"
_CHUNK = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n")


def earlier_copies(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """(page_id, digest, refers_to) of pages whose payload a page with a smaller id has, if it is long enough."""
    keys = pages.select("page_id", F.sha2("html", 256).alias("digest"), F.octet_length("html").alias("bytes")).filter(F.col("bytes") >= least_bytes)
    first = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    return keys.join(first, "digest").filter("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def _header(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field whose value is NULL is left out."""
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *(F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in fields))


def write_archives(pages: DataFrame, path: str, records_per_file: int = 1000) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) into compressed archives under ``path``.

    NULL html is an empty payload, a NULL url or id is left out of the header.
    Of pages with equal payloads, the smallest id is the response. Rows with one id
    are pages of their own.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.regexp_replace("url", r"\s", "%20").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    copies = stored(earlier_copies(pages), "revisits")
    size = F.octet_length("html")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    F.when(F.col("refers_to").isNotNull(), F.concat(F.lit("Content-Length: "), size.cast("string"), F.lit(END)))
                    .when(size == 0, F.lit(f"Transfer-Encoding: chunked{END}0{END}"))
                    .otherwise(F.concat(F.lit(f"Transfer-Encoding: chunked{END}"), F.hex(size), F.lit("\r\n"), "html", F.lit(f"\r\n0{END}"))))
    count = F.greatest(F.lit(1), F.ceil(F.length("block") / SEGMENT_CHARS).cast("int"))
    parts = F.transform(F.sequence(F.lit(1), count), lambda i: F.struct(i.alias("number"), F.substring(F.col("block"), (i - 1) * SEGMENT_CHARS + 1, F.lit(SEGMENT_CHARS)).alias("text")))
    rows = (
        pages.withColumn("digest", F.sha2("html", 256)).join(copies, ["page_id", "digest"], "left").withColumn("block", http).withColumn("digest", F.concat(F.lit("sha256:"), "digest"))
        .withColumn("id", F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))).withColumn("count", count)
        .select("page_id", "url", "refers_to", "digest", "id", "count", F.octet_length("block").alias("total"), F.explode(parts).alias("part"))
    )
    number, several = F.col("part.number"), F.col("count") > 1
    only = lambda condition, value: F.when(condition, value)
    kind = F.when(number > 1, "continuation").when(F.col("refers_to").isNotNull(), "revisit").otherwise("response")
    head = _header(
        ("WARC-Type", kind),
        ("WARC-Record-ID", F.when(number == 1, F.col("id")).otherwise(F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Page-ID", F.col("page_id")),
        ("WARC-Refers-To-Page-ID", F.col("refers_to")),
        ("WARC-Payload-Digest", only(number == 1, F.col("digest"))),
        ("WARC-Segment-Number", only(several, number)),
        ("WARC-Segment-Origin-ID", only(number > 1, F.col("id"))),
        ("WARC-Segment-Total-Length", only(several & (number == F.col("count")), F.col("total"))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length("part.text")),
    )
    # Every record ends with two line ends, which the writer adds.
    (rows.select(F.concat(head, F.lit(END), "part.text").alias("value")).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, block) of each record of an archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        fields = {k.lower(): v for k, v in fields.items()}
        stop = end + 4 + int(fields["content-length"])
        yield fields, data[end + 4 : stop]
        at = stop + 4


def payload(block: bytes) -> tuple[bytes, int]:
    """The body of an HTTP answer without chunked framing, and the length its headers state or it has."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        stated = re.search(rb"content-length: *(\d+)", head, re.I)
        return body, int(stated[1]) if stated else len(body)
    parts, at = [], 0
    while size := int((found := _CHUNK.match(body, at))[1], 16):
        parts.append(body[found.end() : found.end() + size])
        at = found.end() + size + 2
    whole = b"".join(parts)
    return whole, len(whole)


def _row(fields: dict[str, str], block: bytes) -> tuple:
    body, size = payload(block)
    number = lambda name: int(fields[name]) if name in fields else None
    return (fields["warc-type"], fields["warc-record-id"], number("warc-page-id"), fields.get("warc-target-uri"), number("warc-refers-to-page-id"),
            fields.get("warc-payload-digest", "").removeprefix("sha256:"), size, body)


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds], names)


_KINDS = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
_SEGMENT = ["origin", "number", "total", "head", "block"]
_SEGMENT_KINDS = [pa.string(), pa.int64(), pa.int64(), pa.map_(pa.string(), pa.string()), pa.binary()]


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch["content"]:
            found = records(gzip.decompress(data.as_buffer()))
            yield _batch([_row(f, b) for f, b in found if "warc-segment-number" not in f], FIELDS, _KINDS)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch["content"]:
            rows = [(f.get("warc-segment-origin-id", f["warc-record-id"]), int(f["warc-segment-number"]), int(f.get("warc-segment-total-length", 0)) or None, list(f.items()), b)
                    for f, b in records(gzip.decompress(data.as_buffer())) if "warc-segment-number" in f]
            yield _batch(rows, _SEGMENT, _SEGMENT_KINDS)


def reassemble(parts: pa.Table) -> pa.Table:
    """One record from its segments; missing or repeated segments are an error."""
    rows = sorted(parts.to_pylist(), key=lambda r: r["number"])
    block = b"".join(r["block"] for r in rows)
    if [r["number"] for r in rows] != list(range(1, len(rows) + 1)) or rows[-1]["total"] != len(block):
        raise ValueError(f"segments of {rows[0]['origin']} are incomplete: {len(block)} of {rows[-1]['total']} bytes")
    return pa.Table.from_batches([_batch([_row(dict(rows[0]["head"]), block)], FIELDS, _KINDS)])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per page in the archives: type, ids, url, digest, payload length and payload (empty for revisits)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    segments = files.mapInArrow(_segments, "origin string, number long, total long, head map<string,string>, block binary")
    return files.mapInArrow(_whole, SCHEMA).union(segments.groupBy("origin").applyInArrow(reassemble, SCHEMA))
