"""Write web captures as WARC files and read such archives back.

Records longer than a limit are split into segments: the first keeps the
record's type, the others are continuation records that name it as their
origin.  Reading groups the segments by origin, orders them by number,
checks the total length and removes the chunked transfer framing.  A
payload that several captures share is stored once; the other captures are
revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import read_columns, small_batches
from kestrel.operators.joins import join_small
from kestrel.session import work_path

VERSION = "WARC/1.1"
RECORD_END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Longest record block before it is split, and the most records in one file.
SEGMENT_BYTES = 32768
RECORDS_PER_FILE = 4000
CHUNK_BYTES = 8192


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def add_chunked_framing(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def remove_chunked_framing(body: bytes) -> bytes:
    """The payload of a chunked body; raises ValueError where the framing is broken."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(out)
        at = end + 2 + size
        if body[at : at + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        out.append(body[end + 2 : at])
        at += 2


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"{VERSION}\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def capture_records(page_id, url: str | None, payload: bytes, refers_to, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The record or segments of one capture, without the line ends that close a record."""
    digest = payload_digest(payload)
    name = lambda i: f"<urn:capture:{quote(str(i), safe='')}:{digest}>"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(page_id), "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else None, "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    start = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        yield _record(fields | {"WARC-Refers-To": name(refers_to), "WARC-Profile": PROFILE}, start + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = start + b"Transfer-Encoding: chunked\r\n\r\n" + add_chunked_framing(payload)
    if len(block) <= segment_bytes:
        yield _record(fields, block)
        return
    for number, at in enumerate(range(0, len(block), segment_bytes), 1):
        if number > 1:
            fields = {
                "WARC-Type": "continuation", "WARC-Record-ID": f"{name(page_id)[:-1]}:{number}>", "WARC-Date": date,
                "WARC-Segment-Origin-ID": name(page_id),
                "WARC-Segment-Total-Length": len(block) if at + segment_bytes >= len(block) else None,
            }
        yield _record(fields | {"WARC-Segment-Number": number}, block[at : at + segment_bytes])


def write_archive(captures: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                  date: str = "2026-01-01T00:00:00Z", segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one capture per row to gzipped WARC files in ``path``.

    Null payloads count as empty; rows without an id are left out.  Of the
    captures with equal payloads the one with the largest id is the response
    and the others revisit it.
    """
    rows = captures.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload")
    ).withColumn("hash", F.sha2("payload", 256))
    shared = rows.groupBy("hash").agg(F.max("id").alias("response"), F.count("*").alias("n")).filter("n > 1").select("hash", "response")
    marked = join_small(rows, shared, "hash", "left").select(
        "id", "url", "payload", F.when(F.col("response") != F.col("id"), F.col("response")).alias("refers_to")
    )

    def write(batches):
        for batch in small_batches(batches):
            records = [r for row in zip(*(c.to_pylist() for c in batch.columns)) for r in capture_records(*row, date, segment_bytes)]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    # The text writer puts a string's bytes down as they are, and the line separator closes each record.
    records = marked.mapInArrow(write, "record binary").select(F.col("record").cast("string"))
    records.write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(
        path, compression="gzip", lineSep=RECORD_END
    )


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of an uncompressed archive."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = re.sub(r"\r\n[ \t]+", " ", data[at:end].decode("utf-8", "replace")).split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        at = end + 4 + int(fields["content-length"])
        yield fields, data[end + 4 : at]


def _unzipped(data: bytes) -> bytes:
    """All members of a gzip file, or the data itself if it is none."""
    out = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        out.append(member.decompress(data))
        data = member.unused_data
    return b"".join([*out, data])


SEGMENT = "struct<number: int, total: long, fields: map<string, string>, block: binary>"


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per response or revisit of the archives in ``path``.

    Columns: record_id, record_type, target_uri, refers_to, payload_digest
    (as recorded), payload (null for revisits), payload_bytes and complete.
    A record whose segments are missing, or do not add up to the recorded total
    length, or whose framing is broken, has a null payload and ``complete``
    false.  Each file is read as a whole, so files must fit a task's memory.
    """
    files = spark.read.format("binaryFile").load(path).select("content")

    def records(segmented: bool):
        def read(batches):
            for batch in small_batches(batches, 1):
                rows = []
                for fields, block in parse_records(_unzipped(batch.column(0)[0].as_py())):
                    if ("warc-segment-number" in fields) is segmented and fields.get("warc-type") in ("response", "revisit", "continuation"):
                        total = fields.get("warc-segment-total-length")
                        rows.append((fields.get("warc-segment-origin-id") or fields.get("warc-record-id"), {
                            "number": int(fields.get("warc-segment-number", 1)), "total": int(total) if total else None,
                            "fields": list(fields.items()), "block": block,
                        }))
                kind = pa.struct([("number", pa.int32()), ("total", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())), ("block", pa.binary())])
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], kind)], ["origin", "segment"])

        return files.mapInArrow(read, f"origin string, segment {SEGMENT}")

    whole = records(False).select(F.array("segment").alias("segments"))
    joined = records(True).groupBy("origin").agg(F.collect_list("segment").alias("segments")).select("segments")

    def restore(batches):
        columns = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest", "payload", "payload_bytes", "complete"]
        kinds = [pa.string()] * 5 + [pa.binary(), pa.int64(), pa.bool_()]
        for batch in small_batches(batches):
            rows = [row for segments in batch.column(0).to_pylist() for row in restored(segments)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], columns)

    return whole.unionAll(joined).mapInArrow(
        restore, "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload binary, payload_bytes long, complete boolean"
    )


def restored(segments: list[dict]) -> list[tuple]:
    """The capture that some segments make up, as often as its first segment occurs."""
    by_number = {s["number"]: s for s in segments}
    first = by_number.get(1)
    if first is None:
        return []
    fields = dict(first["fields"])
    block = b"".join(by_number[n]["block"] for n in sorted(by_number))
    total = next((s["total"] for s in segments if s["total"] is not None), None)
    segmented = "warc-segment-number" in fields
    complete = not segmented or (sorted(by_number) == list(range(1, len(by_number) + 1)) and total == len(block))
    head, _, body = block.partition(b"\r\n\r\n")
    payload, size = None, None
    if fields["warc-type"] == "revisit":
        length = re.search(rb"(?im)^content-length:\s*(\d+)", head)
        size = int(length[1]) if length else None
    elif complete:
        try:
            payload = remove_chunked_framing(body) if re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", head) else body
            size = len(payload)
        except ValueError:
            complete = False
    digest = payload_digest(payload) if payload is not None else fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    row = (fields.get("warc-record-id"), fields["warc-type"], fields.get("warc-target-uri"), fields.get("warc-refers-to"), digest, payload, size, complete)
    return [row] * sum(s["number"] == 1 for s in segments)


def page_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back, and describe each page's record."""
    path = work_path(spark, "page-archive")
    write_archive(read_columns(spark, data_dir, "pages", "page_id", "url", "html"), path)
    page = lambda c: F.split(F.col(c), ":")[2].cast("long")
    return read_archive(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
