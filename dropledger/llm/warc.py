"""Web archives (WARC 1.1): writing pages as records, and reading them back.

A page's record holds an HTTP response in chunked transfer framing. A block longer
than a segment is cut: the first record has segment number 1, continuation records
name its id as their origin, and the last one the total length. When read, segments
may lie in any files: they are grouped by origin, put in order, checked against the
total length, joined, and freed of the chunk framing.

Of pages with equal payloads, that with the smallest id is stored; the others are
revisit records that refer to it.

Archives are gzip files that Spark writes and reads itself, in whatever store the folder is.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropledger.session import work_root

#: Bytes of a record's block; longer ones are continued.
SEGMENT = 32 << 10
CHUNK = 8 << 10
#: Bytes of payload in an archive file, about.
ARCHIVE_BYTES = 8 << 20
DATE = "2024-01-01T00:00:00Z"
NL = b"\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, name: str, fields: dict[str, object], block: bytes) -> bytes:
    """A record but for the last of the two line ends behind it, which the writer of lines adds."""
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{name}>", "WARC-Date": DATE} | fields | {"Content-Length": len(block)}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + NL + block + NL


def page_records(page_id: int, url: str | None, payload: bytes, digest: str, first: int) -> Iterator[bytes]:
    about = {"WARC-Target-URI": (url or "").replace("\r", "%0D").replace("\n", "%0A"), "WARC-Payload-Digest": f"sha1:{digest}"}
    if first != page_id:
        block = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        yield record("revisit", str(page_id), about | {"WARC-Refers-To": f"<urn:page:{first}>"}, block)
        return
    pieces = [payload[i:i + CHUNK] for i in range(0, len(payload), CHUNK)]
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in pieces) + b"0\r\n\r\n"
    if len(block) <= SEGMENT:
        yield record("response", str(page_id), about, block)
        return
    count = math.ceil(len(block) / SEGMENT)
    for i in range(count):
        part = {"WARC-Segment-Number": i + 1} | ({"WARC-Segment-Origin-ID": f"<urn:page:{page_id}>"} if i else about)
        if i == count - 1:
            part["WARC-Segment-Total-Length"] = len(block)
        yield record("continuation" if i else "response", f"{page_id}/{i + 1}" if i else str(page_id), part, block[i * SEGMENT:(i + 1) * SEGMENT])


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Writes the pages to a new folder of archives. Null html is an empty payload; rows with equal ids must be equal."""
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload")).where("page_id is not null")
    pages = pages.withColumn("sha", F.sha1("payload"))
    repeated = pages.groupBy("sha").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last").select("sha", "first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                page, url, data, sha, first = (c[row].as_py() for c in batch.columns)
                lines = list(page_records(page, url, data, base64.b32encode(bytes.fromhex(sha)).decode(), first))
                yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary())], ["line"])

    each = pages.agg(F.avg(F.octet_length("payload"))).first()[0] or 1
    rows = pages.join(repeated, "sha", "left").select("page_id", "url", "payload", "sha", F.coalesce("first", "page_id").alias("first"))
    lines = rows.mapInArrow(write, "line binary").select(F.col("line").cast("string"))
    lines.write.option("lineSep", "\r\n").option("compression", "gzip").option("maxRecordsPerFile", max(1, int(ARCHIVE_BYTES / max(each, 1)))).text(folder)


def parse(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an archive: header fields with names in lower case, and block."""
    at = 0
    while at < len(data):
        end = data.index(NL + NL, at)
        version, *lines = data[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        head = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        at = end + 4 + int(head["content-length"])
        yield head, data[end + 4:at]
        at += 4


def dechunked(body: bytes) -> bytes:
    out, at = [], 0
    while True:
        end = body.index(NL, at)
        n = int(body[at:end].split(b";")[0], 16)
        if n == 0:
            return b"".join(out)
        out.append(body[end + 2:end + 2 + n])
        at = end + 4 + n


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The pages of all archives in a folder: page_id, record_type, refers_to, payload (null for revisits), payload_bytes,
    payload_digest, and complete: whether all segments are there and the payload has the length and digest it should have."""
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = lambda x: x.removeprefix("<urn:page:").removesuffix(">")
        for batch in batches:
            for content in batch["content"]:
                rows = [(name(h.get("warc-segment-origin-id", h["warc-record-id"])), int(h.get("warc-segment-number", 1)), int(h.get("warc-segment-total-length", -1)),
                         h["warc-type"], name(h["warc-refers-to"]) if "warc-refers-to" in h else None, h.get("warc-payload-digest"), block)
                        for h, block in parse(gzip.decompress(content.as_py()))]
                for i in range(0, len(rows), 200):
                    yield pa.RecordBatch.from_pylist([dict(zip(("page", "segment", "total", "type", "refers", "digest", "block"), r, strict=True)) for r in rows[i:i + 200]],
                                                     pa.schema([("page", pa.string()), ("segment", pa.int32()), ("total", pa.int64()), *((c, pa.string()) for c in ("type", "refers", "digest")), ("block", pa.binary())]))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                head, _, body = r["block"].partition(NL + NL)
                fields = dict(x.lower().split(b": ", 1) for x in head.split(NL)[1:])
                whole = r["numbers"] == r["last"] and r["total"] in (-1, len(r["block"]))
                payload = None
                if r["type"] == "response" and whole:
                    payload = dechunked(body) if fields.get(b"transfer-encoding") == b"chunked" else body
                digest = payload_digest(payload) if payload is not None else r["digest"].removeprefix("sha1:")
                out.append({"page_id": int(r["page"]), "record_type": r["type"], "refers_to": r["refers"] and int(r["refers"]), "payload": payload,
                            "payload_bytes": len(payload) if payload is not None else int(fields.get(b"content-length", -1)), "payload_digest": digest,
                            "complete": whole and r["digest"] == f"sha1:{digest}"})
            yield pa.RecordBatch.from_pylist(out, pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
                                                             ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("complete", pa.bool_())]))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    found = files.mapInArrow(segments, "page string, segment int, total long, type string, refers string, digest string, block binary")
    first = lambda c: F.min_by(c, "segment").alias(c)
    joined = found.groupBy("page").agg(first("type"), first("refers"), first("digest"), F.max("total").alias("total"), F.max("segment").alias("last"),
                                       F.array_sort(F.collect_set(F.struct("segment", "block"))).alias("parts"))
    # counted in the array: a distinct count beside it would shuffle all blocks once more
    joined = joined.withColumns({"numbers": F.size(F.array_distinct("parts.segment")),
                                 "block": F.aggregate("parts.block", F.lit(b""), lambda a, b: F.concat(a, b))}).drop("parts")
    return joined.mapInArrow(decode, "page_id long, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string, complete boolean")


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all ``pages`` to web archives and tells what is read back from them, and whether each page is complete."""
    archives = f"{work_root(spark)}/warc-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    return read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "complete")
