"""Web captures in WARC files, and a merged index of their histories.

Tasks write their captures as records of gzip-compressed WARC files.  Of equal
payloads only one is stored; the others become revisits that refer to it.
Reading an archive back gives a run of index entries, sorted by URL key and
time.  The runs are merged into one index over all archives: each task gets a
range of keys with its slice of every run, and merges the slices with a loser
tree.  Ranges include time and id, so a URL captured very often is split.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlift.llm.loser_tree import merge_runs
from ledgerlift.llm.shared_files import open_input, open_output
from ledgerlift.session import run_folder
from ledgerlift.sinks.files import write_and_read

# An archive that has grown to this size is closed and a new one begun.
# Captures that one task merges, about.
RANGE_CAPTURES = 200_000
ARCHIVE_BYTES = 1 << 30
CAPTURE = "urn:capture:"

INDEX = (
    "run string, url_key string, captured_at timestamp, id long, url string, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, offset long"
)


def url_key(url: str) -> str:
    """A key that sorts captures by host from the top-level domain down, then by path and query."""
    parts = re.match(r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(?::(\d+))?([^#]*)", url.strip(), re.I)
    host, port, path = parts.groups()
    host = re.sub(r"^www\d*\.", "", host.lower().rstrip("."))
    port = f":{port}" if port and port not in ("80", "443") else ""
    return ",".join(reversed(host.split("."))) + f"{port}){path or '/'}"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(capture: int | None, url: str | None, at: datetime, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip member with a response, or with a revisit if ``refers_to`` names another capture."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{CAPTURE}{'' if capture is None else capture}>",
        f"WARC-Date: {at:%Y-%m-%dT%H:%M:%S.%fZ}",
        f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <{CAPTURE}{refers_to}>")
    packer = zlib.compressobj(wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def read_records(path: str) -> Iterator[tuple[int, dict[str, str], dict[str, str], bytes]]:
    """Record by record: its offset in the file, WARC fields, HTTP fields and the payload it holds."""
    with open_input(path) as source:
        offset, held = 0, b""
        while held or (held := source.read(1 << 20)):
            unpacker, parts, used = zlib.decompressobj(wbits=31), [], 0
            while not unpacker.eof:
                held = held or source.read(1 << 20)
                if not held:
                    raise EOFError(f"{path} ends within the record at {offset}")
                parts.append(unpacker.decompress(held))
                used += len(held) - len(unpacker.unused_data)
                held = unpacker.unused_data
            head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
            fields = _fields(head)
            http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
            yield offset, fields, _fields(http), payload
            offset += used


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    out, written, names = None, 0, []
    for batch in batches:
        for row in range(batch.num_rows):
            capture, url, at, refers_to = (batch.column(c)[row].as_py() for c in ("id", "url", "captured_at", "refers_to"))
            if out is None or written >= ARCHIVE_BYTES:
                if out:
                    out.close()
                names.append(f"{folder}/{uuid.uuid4().hex}.warc.gz")
                out, written = open_output(names[-1]), 0
            payload = batch.column("payload")[row].as_py().encode()
            written += out.write(record(capture, url, at.astimezone(timezone.utc), payload, refers_to))
    if out:
        out.close()
    yield pa.record_batch([pa.array(names, pa.string())], ["archive"])


def _index(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    number = lambda name: int(name.removeprefix(f"<{CAPTURE}").rstrip(">")) if name and name != f"<{CAPTURE}>" else None
    for batch in batches:
        for path in batch.column("archive").to_pylist():
            entries = []
            for offset, fields, http, payload in read_records(path):
                kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if kind == "response" and digest != _digest(payload):
                    raise ValueError(f"{path}: the payload at {offset} doesn't have its digest")
                url = fields.get("WARC-Target-URI")
                at = datetime.strptime(fields["WARC-Date"], "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=timezone.utc)
                size = len(payload) if kind == "response" else int(http["Content-Length"])
                capture = number(fields["WARC-Record-ID"])
                entries.append((path, url_key(url or ""), at, capture, url, size, digest, kind, number(fields.get("WARC-Refers-To")), offset))
            entries.sort(key=_order)
            columns = zip(*entries) if entries else [[]] * len(schema)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _order(entry: tuple) -> tuple:
    _, key, at, capture = entry[:4]
    return key, at, capture is not None, capture or 0


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the slices of all runs in one range of keys; rows come run by run, each in order."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    runs: dict[str, list[tuple]] = {}
    for row, entry in enumerate(zip(*(table.column(c).to_pylist() for c in ("run", "url_key", "captured_at", "id")))):
        runs.setdefault(entry[0], []).append((_order(entry), row))
    order = [row for _, row in merge_runs(runs.values())]
    yield from table.take(pa.array(order, pa.int64())).to_batches(10_000)


def write_archives(
    pages: DataFrame,
    least_bytes: int = 0,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    time_column: str = "captured_at",
) -> DataFrame:
    """Write each page as a WARC record; return the paths of the archives (column ``archive``).

    Of pages with equal payloads of at least ``least_bytes`` the one with the
    largest id is stored and the others refer to it.  A NULL payload is an empty
    one; a NULL URL leaves the record without one; a NULL time becomes the start
    of 1970, as every record needs one; a page without an id is always stored whole.  Every row is a record, repeated ids too.  Other columns are
    ignored.
    """
    folder = f"{run_folder(pages.sparkSession, 'archives')}/warc"
    rows = pages.select(
        F.col(id_column).alias("id"),
        F.col(url_column).alias("url"),
        F.coalesce(F.col(time_column).cast("timestamp"), F.timestamp_seconds(F.lit(0))).alias("captured_at"),
        F.coalesce(F.col(payload_column), F.lit("")).alias("payload"),
    ).withColumn("sha1", F.when((F.octet_length("payload") >= least_bytes) & F.col("id").isNotNull(), F.sha1("payload")))
    stored = rows.groupBy("sha1").agg(F.max("id").alias("stored"), F.min("id").alias("other")).filter("stored <> other")
    rows = rows.join(stored, "sha1", "left").withColumn("refers_to", F.when(F.col("stored") != F.col("id"), F.col("stored")))
    archives = rows.select("id", "url", "captured_at", "payload", "refers_to").mapInArrow(partial(_write, folder=folder), "archive string")
    return write_and_read(archives, f"{folder}-written")


def capture_index(archives: DataFrame) -> DataFrame:
    """Read archives back and merge their index: all captures by URL key, time and id.

    Rows are in order over all partitions.  Each has the capture's ``id``,
    ``url``, size and SHA-1 digest (base 32) of its full payload, whether it is a
    response or a revisit and of which capture, and where its record lies (the
    archive as ``run``, and ``offset``).
    """
    spark = archives.sparkSession
    types = {"string": pa.string(), "long": pa.int64(), "timestamp": pa.timestamp("us", "UTC")}
    schema = pa.schema([(name, types[kind]) for name, kind in (field.split() for field in INDEX.split(", "))])
    each = archives.repartition(max(1, archives.count()))  # a task for each archive
    runs = each.mapInArrow(partial(_index, schema=schema), INDEX)
    runs = write_and_read(runs, run_folder(spark, "capture-runs"))
    key = ["url_key", "captured_at", "id"]
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-runs.count() // RANGE_CAPTURES))
    return runs.repartitionByRange(ranges, *key).sortWithinPartitions("run", *key).mapInArrow(_merge, INDEX)
