"""Archive round trips over payloads invented for the test, look-alike records among them."""

from __future__ import annotations

import base64
import hashlib

import pytest

from liftlog.llm import warc
from liftlog.session import new_workspace

# Made up for the test: a payload that holds what looks like whole records.
LOOKALIKE = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
PAYLOADS = [b"", None, b"abc", b"abc", LOOKALIKE * 3, b"\xff\xfe\x00" + LOOKALIKE, b"x" * 100_000, b"\r\n\r\n", b"a\r\n\r\nb", b"abc"]


@pytest.mark.parametrize("range_bytes", [97, 1000, 16 << 20])
def test_round_trip(spark, range_bytes):
    rows = [(i, None if i == 3 else f"http://example.org/{i}\n", p, "extra") for i, p in enumerate(PAYLOADS)]
    path = new_workspace(spark, "test-warc")
    pages = spark.createDataFrame(rows, "id long, url string, payload binary, digest string")
    warc.write_archive(pages.coalesce(2), path)
    read = {int(r.record_id[12:-1]): r for r in warc.read_archive(spark, path, range_bytes).collect()}
    assert sorted(read) == list(range(len(PAYLOADS)))
    for i, payload in enumerate(PAYLOADS):
        kept = read[i] if read[i].record_type == "response" else read[int(read[i].refers_to[12:-1])]
        assert bytes(kept.payload) == (payload or b"")
        assert read[i].payload_digest == base64.b32encode(hashlib.sha1(payload or b"").digest()).decode()
    assert {i for i in read if read[i].record_type == "revisit"} == {0, 2, 3}


def test_headers_of_any_length(spark):
    path = new_workspace(spark, "test-warc")
    rows = [(i, f"http://example.org/{i}?" + "q" * (300_000 * (i == 1)), b"page %d" % i) for i in range(4)]
    warc.write_archive(spark.createDataFrame(rows, "id long, url string, payload binary").coalesce(1), path)
    read = warc.read_archive(spark, path, 10_000).collect()
    assert sorted((r.target_uri, bytes(r.payload)) for r in read) == [(url, payload) for _, url, payload in rows]


def test_small_payloads_are_stored_in_full(spark):
    path = new_workspace(spark, "test-warc")
    warc.write_archive(spark.createDataFrame([(1, "u", b"ab"), (2, "u", b"ab"), (3, "u", b"abcd"), (4, "u", b"abcd")],
                                             "id long, url string, payload binary"), path, min_revisit_bytes=3)
    kinds = {r.record_id[12:-1]: r.record_type for r in warc.read_archive(spark, path).collect()}
    assert kinds == {"1": "response", "2": "response", "3": "revisit", "4": "response"}


def test_page_descriptions_and_empty_table(spark):
    schema = "page_id long, url string, html string, payload string"
    pages = spark.createDataFrame([(1, "u", "é", None), (2, None, "é", None), (3, "u", None, None)], schema)
    rows = {r.page_id: r for r in warc.page_round_trip(spark, new_workspace(spark, "test-warc"), pages).collect()}
    assert [(rows[i].payload_bytes, rows[i].record_type, rows[i].refers_to) for i in (1, 2, 3)] == [
        (2, "revisit", 2), (2, "response", None), (0, "response", None)]
    assert warc.page_round_trip(spark, new_workspace(spark, "test-warc"), spark.createDataFrame([], schema)).count() == 0
