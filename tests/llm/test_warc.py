"""Archives are an exact round trip of pages."""

import hashlib

import pyarrow as pa
import pytest

from meterline.llm import warc

PAGES = [
    (1, "http://a.example/\r\nX: y", "<p>é</p>" * 30), (2, None, "<p>é</p>" * 30), (0, "http://b.example", "<p>é</p>" * 30), (3, "u", None), (4, "u", ""),
    (5, "u", "short"), (6, "u", "short"), (7, "u", "WARC/1.1\r\n\r\n0\r\n\r\n" * 9000), (8, "u", "漢" * 200_000), (9, "u", "漢" * 200_000), (None, "u", "no id" * 50),
]


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "-") for p in PAGES], "page_id long, url string, html string, refers_to string")
    warc.write_archives(pages, str(tmp_path / "archive"), records_per_file=3)
    got = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "archive")).collect()}
    assert len(got) == len(PAGES)
    revisits = {1: 0, 2: 0, 9: 8}
    for page_id, url, html in PAGES:
        data, row = (html or "").encode(), got[page_id]
        assert row.payload_bytes == len(data) and row.payload_digest == hashlib.sha256(data).hexdigest()
        assert (row.record_type, row.refers_to) == (("revisit", revisits[page_id]) if page_id in revisits else ("response", None))
        assert bytes(row.payload) == (b"" if page_id in revisits else data)


def test_missing_segment_is_an_error():
    head = [("warc-type", "response"), ("warc-record-id", "x")]
    rows = [("x", 1, None, head, b"HTTP/1.1 200 OK\r\n\r\nab"), ("x", 3, 25, head, b"cd")]
    with pytest.raises(ValueError, match="incomplete"):
        warc.reassemble(pa.Table.from_batches([warc._batch(rows, warc._SEGMENT, warc._SEGMENT_KINDS)]))


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_rows_with_one_id_are_pages_of_their_own(spark, tmp_path):
    pages = [(1, "u", "copied " * 30), (5, "u", "copied " * 30), (5, "u", "unique " * 30)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archive"))
    got = warc.read_archives(spark, str(tmp_path / "archive")).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to, bytes(r.payload)[:6]) for r in got) == [
        (1, "response", None, b"copied"), (5, "response", None, b"unique"), (5, "revisit", 1, b"")]
