"""Writing web pages to WARC archives, and a reader that can start anywhere in a file.

Archives hold one gzip member per record, so a task can be given any range of
bytes: it looks for the gzip signature, takes a place for a record if what it
unpacks there starts like one, and then reads every record that starts inside
its range, to the end even where that lies beyond.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruralcast.session import ship_package, work_dir, write_step

MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_BYTES = 256 << 20
SPLIT_BYTES = 32 << 20
_READ = 1 << 20


class Record(NamedTuple):
    record_id: str
    record_type: str
    uri: str | None
    refers_to: str | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_urn(number: int) -> str:
    """A record id that holds a 64-bit row id."""
    return uuid.UUID(int=number & (1 << 64) - 1).urn


def row_id(urn: str | None) -> int | None:
    """The row id in a record id, or None for the ids of other archives."""
    number = uuid.UUID(urn).int if urn else 1 << 64
    return None if number >> 64 else number - (1 << 64) * (number >> 63)


def packed_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A gzip member with a response, or with a revisit that refers to the response that holds the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{record_urn(page_id)}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest(payload)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {' '.join(url.split())}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{record_urn(refers_to)}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head = "\r\n".join(lines).encode("utf-8", "replace")
    return gzip.compress(head + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parsed_record(data: bytes) -> Record:
    """The record in an unpacked gzip member; a revisit's length comes from its HTTP header."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields.get("content-length", len(rest)))].partition(b"\r\n\r\n")
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    kind = fields.get("warc-type", "")
    if kind == "revisit":
        size, code, body = int(_fields(http).get("content-length", 0)), fields.get("warc-payload-digest", "").removeprefix("sha1:"), None
    else:
        size, code, body = len(payload), digest(payload), payload
    return Record(bare("warc-record-id"), kind, bare("warc-target-uri"), bare("warc-refers-to"), size, code, body)


def records_in_range(file: BinaryIO, start: int, stop: int) -> Iterator[Record]:
    """Records whose gzip member starts at a byte from ``start`` to before ``stop``."""
    file.seek(start)
    at, held = start, b""  # held: bytes read from position ``at`` on
    while at < stop:
        found = held.find(MAGIC)
        if found < 0:
            more = file.read(_READ)
            keep = len(held) if not more else min(2, len(held))  # the signature may lie across two reads
            at, held = at + len(held) - (0 if not more else keep), held[len(held) - keep:] + more if more else b""
            if not more:
                return
            continue
        at, held = at + found, held[found:]
        if at >= stop:
            return
        unpack, parts, feed, fed, valid = zlib.decompressobj(31), [], held, len(held), True
        try:
            while not unpack.eof:
                if feed:
                    parts.append(unpack.decompress(feed))
                if parts and not b"".join(parts[:3])[:5] == b"WARC/"[:len(b"".join(parts[:3])[:5])]:
                    valid = False
                    break
                if not unpack.eof:
                    feed = file.read(_READ)
                    if not feed:
                        valid = False
                        break
                    held += feed
                    fed += len(feed)
        except zlib.error:
            valid = False
        data = b"".join(parts)
        if valid and data.startswith(b"WARC/"):
            yield parsed_record(data)
            used = fed - len(unpack.unused_data)
        else:
            used = 1  # a chance signature inside other data
        at, held = at + used, held[used:]


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   least_revisit_bytes: int = 0, out_dir: str | None = None) -> DataFrame:
    """Write a record for every row and return the archives written: ``(path, bytes)``.

    Of rows with equal payloads of at least ``least_revisit_bytes`` bytes, the one
    with the smallest id is written in full and the others refer to it; rows that
    repeat that id are written in full too. A NULL payload counts as empty, a NULL
    url is left out, and rows with a NULL id are not written. Files are named
    afresh by every attempt of a task, and only those of attempts that succeeded
    are listed, so a lost executor leaves no record twice.
    """
    spark = pages.sparkSession
    ship_package(spark)
    root = f"{(out_dir or work_dir(spark)).rstrip('/')}/archives-{uuid.uuid4().hex}"
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).alias("payload")).where("id is not null")
    known = rows.where(F.octet_length("payload") >= least_revisit_bytes).select("id", F.unhex(F.sha1("payload")).alias("code"))
    first = known.groupBy("code").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = known.join(first, "code").where("id > refers_to").select("id", "refers_to").distinct()

    def written(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = pyarrow.fs.FileSystem.from_uri(root)
        files.create_dir(base, recursive=True)
        out = None
        for t in tables:
            for page_id, url, payload, refers_to in zip(*(c for c in t.columns)):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = files.open_output_stream(f"{base}/{name}", compression=None)
                out.write(packed_record(page_id.as_py(), url.as_py(), payload.as_py().encode("utf-8", "surrogatepass"), refers_to.as_py()))
                if out.tell() >= ARCHIVE_BYTES:
                    yield pa.record_batch([pa.array([f"{root}/{name}"]), pa.array([out.tell()])], ["path", "bytes"])
                    out.close()
                    out = None
        if out is not None:
            yield pa.record_batch([pa.array([f"{root}/{name}"]), pa.array([out.tell()])], ["path", "bytes"])
            out.close()

    return write_step(rows.join(revisits, "id", "left").select("id", "url", "payload", "refers_to")
                      .mapInArrow(written, "path string, bytes long"), "archives")


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES, with_payload: bool = True) -> DataFrame:
    """All records of the archives listed as ``(path, bytes)``, read by as many tasks as there are byte ranges."""
    spark = archives.sparkSession
    ship_package(spark)
    ranges = archives.select("path", F.explode(F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes))).alias("start"))
    n = max(1, ranges.count())

    def read(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*Record._fields[:-1], "payload"]
        for t in tables:
            for path, start in zip(t.column(0).to_pylist(), t.column(1).to_pylist()):
                files, inside = pyarrow.fs.FileSystem.from_uri(path)
                with files.open_input_file(inside) as f:
                    held, size = [], 0
                    for r in records_in_range(f, start, start + split_bytes):
                        held.append(r if with_payload else r._replace(payload=None))
                        size += len(held[-1].payload or b"")
                        if size > 8 << 20 or len(held) >= 5000:
                            yield _batch(held, names)
                            held, size = [], 0
                    if held:
                        yield _batch(held, names)

    return ranges.repartition(min(n, 100_000), "path", "start").mapInArrow(
        read, "record_id string, record_type string, uri string, refers_to string, payload_bytes long, payload_digest string, payload binary")


def _batch(records: list[Record], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*records), kinds)], names)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report what each record holds."""
    ship_package(spark)
    records = read_archives(write_archives(spark.read.parquet(f"{source_dir}/pages.parquet")), with_payload=False)
    number = lambda c: F.conv(F.substring(F.regexp_replace(c, "-", ""), -16, 16), 16, -10).cast("long")
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          number("refers_to").alias("refers_to"))
