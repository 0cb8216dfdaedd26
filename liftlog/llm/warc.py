"""WARC archives: write payloads as records, and read records back in parallel.

An archive is a run of records, each announcing its own length, so only a
walk from the first byte tells true records from payloads that happen to
contain record headers. The reader splits files into byte ranges. Each task
finds every place that looks like a record and emits where its successor
would start. Pointer jumping over these links from each file's first byte
keeps the reachable records and rejects look-alikes inside payloads.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlog.llm.staging import staged

MAGIC = b"WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RANGE_BYTES = 16 << 20
HEADER_BYTES = 1 << 16  # read first of a header that runs past a range; longer ones take more reads
BATCH_BYTES = 8 << 20

RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, "
           "payload_digest string, payload binary")


def sha1_base32(data: Column) -> Column:
    """SHA-1 of a binary column in base32, as WARC digests are written."""
    digits = F.sha1(data)
    parts = []
    for group in range(8):
        bits = F.conv(F.substring(digits, 1 + 5 * group, 5), 16, 10).cast("int")
        parts += [F.substr(F.lit(BASE32), F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1))
                  for shift in (15, 10, 5, 0)]
    return F.concat(*parts)


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (id long, url string, payload binary).

    Among rows with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the largest id is stored in full and the others refer to it.
    A null payload counts as empty, a null url is left out, and a row without
    an id is stored in full. Each task writes one uncompressed archive through
    Spark's own writer, so a lost task leaves no partial file.
    """
    rows = pages.select("id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", sha1_base32(F.col("payload")))
    keys = staged(rows.where(F.octet_length("payload") >= min_revisit_bytes).select("id", "digest"), "warc-digests")
    kept = keys.groupBy("digest").agg(F.max("id").alias("response_id"), F.count("*").alias("n")).where("n > 1")
    # Written first, so that Spark knows its size and need not shuffle payloads to join a small table.
    revisits = staged(keys.join(kept, "digest").where("id < response_id")
                      .select("id", "digest", "response_id").distinct(), "warc-revisits")
    rows = rows.join(revisits, ["id", "digest"], "left")
    revisit = F.col("response_id").isNotNull()
    block = F.when(revisit, F.lit(HTTP_HEAD.encode())).otherwise(F.concat(F.lit(HTTP_HEAD.encode()), "payload"))
    rows = rows.select("id", "url", "digest", "response_id", revisit.alias("revisit"), block.alias("block"))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def urn(record: Column) -> Column:
        return F.concat(F.lit("<urn:record:"), record.cast("string"), F.lit(">"))

    head = F.concat(
        F.lit(MAGIC.decode()),
        line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.col("id"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        line("WARC-Refers-To", urn(F.col("response_id"))),
        line("WARC-Profile", F.when(F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"))
    record = F.concat(head.cast("binary"), F.col("block")).cast("string")
    rows.select(record.alias("value")).write.option("lineSep", RECORD_END).text(path)


class _Archive:
    """Random access to one file, local or in any store that pyarrow knows."""

    def __init__(self, uri: str):
        from pyarrow import fs

        uri = re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "file:///", uri))
        store, path = fs.FileSystem.from_uri(uri)
        self.file = store.open_input_file(path)

    def read(self, start: int, end: int) -> bytes:
        return self.file.read_at(end - start, start)


def _header(data: bytes, at: int, archive: _Archive, start: int, length: int) -> tuple[dict[str, str], int] | None:
    """Fields of the record header at ``data[at:]`` and its size; None if it is not one."""
    end = data.find(b"\r\n\r\n", at)
    first, last, size = start + at, 0, HEADER_BYTES
    while end < 0 and last < length:  # the header runs on beyond what was read
        last, size = min(length, first + size), 2 * size
        data, at = archive.read(first, last), 0
        end = data.find(b"\r\n\r\n")
    if end < 0:
        return None
    lines = data[at + len(MAGIC):end].decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    return (fields, end + 4 - at) if fields.get("content-length", "").isdigit() else None


def _candidate_links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each range, where the chain from each candidate record leaves the range."""
    for frame in frames:
        for path, length, start, end in zip(frame.path, frame.length, frame.start, frame.end):
            archive = _Archive(path)
            data = archive.read(start, min(length, end + len(MAGIC) - 1))
            found, at = {}, data.find(MAGIC)
            while at >= 0:
                if parsed := _header(data, at, archive, start, length):
                    fields, size = parsed
                    found[start + at] = start + at + size + int(fields["content-length"]) + len(RECORD_END)
                at = data.find(MAGIC, at + 1)
            for offset in sorted(found, reverse=True):
                if found[offset] < end:
                    found[offset] = found.get(found[offset], -1)
            yield pd.DataFrame({"path": path, "offset": list(found), "successor": list(found.values())})


def _read_records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk each range from its first true record to the range's end."""
    columns = [x.split()[0] for x in RECORDS.split(", ")]
    for frame in frames:
        for path, length, offset, end in zip(frame.path, frame.length, frame.offset, frame.end):
            archive, rows, held = _Archive(path), [], 0
            start, data = offset, archive.read(offset, end)
            while offset < end:
                at = offset - start
                whole = data if end - offset >= len(MAGIC) else archive.read(start, min(length, end + len(MAGIC)))
                parsed = _header(whole, at, archive, start, length) if whole[at:at + len(MAGIC)] == MAGIC else None
                if parsed is None:
                    break
                fields, size = parsed
                body = offset + size
                offset = body + int(fields["content-length"])
                block = data[body - start:offset - start] if offset <= end else archive.read(body, offset)
                payload = block.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else block
                rows.append((fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"),
                             fields.get("warc-refers-to"), fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, payload))
                held += len(payload)
                offset += len(RECORD_END)
                if held >= BATCH_BYTES:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns)


def _true_starts(ranges: DataFrame, links: DataFrame, steps: int) -> DataFrame:
    """The first true record of each range: offsets reachable from the start of their file."""
    entries = links.select("path", F.col("successor").alias("offset")).distinct()
    reached = ranges.where("start = 0").select("path", F.lit(0).cast("long").alias("offset"))
    jumps = staged(links.join(entries.union(reached).distinct(), ["path", "offset"], "left_semi"), "warc-links")
    for _ in range(steps):
        reached = staged(reached.join(jumps, ["path", "offset"]).select("path", F.col("successor").alias("offset"))
                         .union(reached).distinct(), "warc-reached")
        onward = jumps.select("path", F.col("offset").alias("successor"), F.col("successor").alias("next"))
        jumps = staged(jumps.join(onward, ["path", "successor"]).select("path", "offset", F.col("next").alias("successor")), "warc-links")
    return reached


def read_archive(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read every record of the uncompressed archives in ``path``, a task for each ``range_bytes``.

    Returns record_id, record_type, target_uri, refers_to, payload_digest and
    payload (without its HTTP head; empty for revisits). Reading a damaged
    archive ends at the first record whose successor is missing. An archive
    without records gives no rows.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long")))
    ranges = files.select("path", "length", first.alias("start")).withColumn("end", F.least("length", F.col("start") + range_bytes))
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = staged(ranges.repartition(width, "path", "start").mapInPandas(_candidate_links, "path string, offset long, successor long"), "warc-candidates")
    most = math.ceil((files.agg(F.max("length")).first()[0] or 0) / range_bytes)  # ranges in a file
    starts = _true_starts(ranges, links, math.ceil(math.log2(most)) if most > 1 else 0)
    starts = starts.join(files, "path").where("offset < length")
    starts = starts.withColumn("end", F.least("length", F.col("offset") - F.col("offset") % range_bytes + range_bytes))
    return starts.repartition(width, "path", "offset").mapInPandas(_read_records, RECORDS)


def page_round_trip(spark: SparkSession, archive_dir: str, pages: DataFrame) -> DataFrame:
    """Archive every page's html under ``archive_dir``, read it back and describe each record.

    Revisit records hold no payload; their size is that of the response they
    refer to. Extra columns of ``pages`` are ignored.
    """
    write_archive(pages.select(F.col("page_id").alias("id"), "url", F.col("html").cast("binary").alias("payload")), archive_dir)
    number = lambda c: F.regexp_extract(c, r"record:(-?\d+)>", 1).try_cast("long")
    seen = staged(read_archive(spark, archive_dir).select(
        number("record_id").alias("page_id"), "record_type", number("refers_to").alias("refers_to"),
        F.octet_length("payload").cast("long").alias("own_bytes"),
        F.when(F.col("record_type") == "revisit", F.col("payload_digest")).otherwise(sha1_base32(F.col("payload"))).alias("payload_digest")), "warc-records")
    revisits = seen.where("record_type = 'revisit'")
    sizes = (seen.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("own_bytes").alias("payload_bytes"), "payload_digest")
             .distinct())
    out = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    resolved = revisits.join(sizes, ["refers_to", "payload_digest"], "left").select(*out)
    return seen.where("record_type = 'response'").withColumn("payload_bytes", F.col("own_bytes")).select(*out).unionByName(resolved)
