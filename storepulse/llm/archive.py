"""Web archives inside ZIP packages: writing, and reading single records by range.

A package holds ``archive/data.warc.gz`` (one gzip member per record) and ``indexes/index.jsonl``
(offset and length of every record), both stored without further compression. A reader finds them
through the package's central directory, or its ZIP64 form, and then reads only the byte ranges that
it needs; nothing is unpacked to disk. Files are opened through Arrow's file systems, so a package
may lie in any store that all executors reach.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.session import materialise, work_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
WRITTEN_AT = "2026-01-01T00:00:00Z"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


# --- reading ZIP directories

def read_range(file: BinaryIO, at: int, size: int) -> bytes:
    file.seek(at)
    return file.read(size)


def _wide(extra: bytes, short: list[int]) -> list[int]:
    """Replace fields that hold all ones by their 64-bit values from the ZIP64 extra field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if value == 0xFFFFFFFF else value for value in short]
        at += 4 + size
    return short


def stored_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """First byte and length of every member that is stored without compression."""
    tail_at = max(0, size - 22 - 0xFFFF - 20)
    tail = read_range(file, tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory found")
    directory_size, directory_at = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        record = read_range(file, struct.unpack_from("<Q", tail, end - 12)[0], 56)
        directory_size, directory_at = struct.unpack_from("<QQ", record, 40)
    directory, at, out = read_range(file, directory_at, directory_size), 0, {}
    while directory[at:at + 4] == b"PK\x01\x02":
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header_at, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        full, packed, header_at = _wide(extra, [full, packed, header_at])
        if method == 0:
            skip = struct.unpack_from("<HH", read_range(file, header_at, 30), 26)
            out[name] = (header_at + 30 + sum(skip), full)
        at += 46 + name_size + extra_size + note_size
    return out


# --- records

def record_bytes(key, url: str | None, payload: bytes, digest: str, refers_to) -> bytes:
    """One gzip member with a response, or with a revisit that leaves the payload out."""
    name = "" if key is None else key
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{name}>", f"WARC-Date: {WRITTEN_AT}",
            f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~') if url else f'urn:page:{name}'}",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response"]
    block = _HTTP.format(len(payload)).encode()
    if refers_to is None:
        block += payload
    else:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return gzip.compress("\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n",
                         compresslevel=4, mtime=0)


def parse_record(packed: bytes) -> tuple:
    """(page, payload or None, payload_bytes, payload_digest, record_type, refers_to) of a gzip member."""
    raw = gzip.decompress(packed)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    page = re.fullmatch(r"<urn:page:(.*)>", fields["WARC-Record-ID"])[1] or None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "revisit":
        return page, None, size, digest, "revisit", re.fullmatch(r"<urn:page:(.*)>", fields["WARC-Refers-To"])[1]
    if len(payload) != size or hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the record of page {page} is damaged")
    return page, payload, size, digest, "response", None


# --- jobs

def _open_store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def mark_revisits(pages: DataFrame, key: str = "page_id", payload: str = "html", least_bytes: int = 100) -> DataFrame:
    """Rows (page, url, payload, digest, refers_to): of equal payloads of at least ``least_bytes``
    the smallest key keeps its payload and the others refer to it."""
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    # short payloads, of which many may be equal, match nothing and are spread by page
    lone = F.concat(F.lit("page "), F.xxhash64(F.col(key), F.col("url")).cast("string"))
    rows = pages.select(F.col(key).alias("page"), F.col("url"), body.alias("payload"), F.sha2(body, 256).alias("digest"),
                        F.when(F.octet_length(body) >= least_bytes, F.sha2(body, 256)).otherwise(lone).alias("sought"))
    firsts = (pages.where(F.octet_length(payload) >= least_bytes)
              .groupBy(F.sha2(F.col(payload).cast("binary"), 256).alias("same"))
              .agg(F.min(key).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    return (rows.join(firsts, rows["sought"] == firsts["same"], "left")
            .select("page", "url", "payload", "digest", F.when(F.col("page") > F.col("first"), F.col("first")).alias("refers_to")))


def write_packages(records: DataFrame, folder: str, package_bytes: int = 256 << 20) -> DataFrame:
    """Write rows of mark_revisits() into packages and return their paths.

    Every attempt of a task writes files of its own name, and the returned table, which is stored,
    lists only those of attempts that succeeded; so lost or repeated tasks leave nothing behind that
    a reader would see."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_store(folder)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        row = next(rows, None)
        while row is not None:
            store.create_dir(root, recursive=True)
            name, index, at = f"{uuid.uuid4().hex}.zip", [], 0
            with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(DATA, "w", force_zip64=True) as data:
                    while row is not None and at < package_bytes:
                        data.write(packed := record_bytes(*row))
                        index.append(json.dumps({"page": row[0], "offset": at, "length": len(packed)}))
                        at += len(packed)
                        row = next(rows, None)
                package.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": pa.array([len(index)], pa.int64()),
                                              "bytes": pa.array([at], pa.int64())})

    return materialise(records.select("page", "url", "payload", "digest", "refers_to")
                       .mapInArrow(run, "path string, records long, bytes long"), "archive-manifest")


def record_ranges(packages: DataFrame, path: str = "path", range_bytes: int = 4 << 20) -> DataFrame:
    """Rows (path, start, lengths): runs of consecutive records as absolute byte ranges."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                store, inner = _open_store(name)
                with store.open_input_file(inner) as file:
                    members = stored_members(file, file.size())
                    data_at, _ = members[DATA]
                    entries = [json.loads(line) for line in read_range(file, *members[INDEX]).splitlines()]
                starts, runs = [], []
                for entry in entries:
                    if not runs or sum(runs[-1]) >= range_bytes:
                        starts.append(data_at + entry["offset"])
                        runs.append([])
                    runs[-1].append(entry["length"])
                yield pa.RecordBatch.from_pydict({"path": [name] * len(runs), "start": pa.array(starts, pa.int64()),
                                                  "lengths": pa.array(runs, pa.list_(pa.int64()))})

    return packages.select(path).mapInArrow(run, "path string, start long, lengths array<long>")


def read_packages(packages: DataFrame, key_type: str = "long", task_bytes: int = 64 << 20) -> DataFrame:
    """All records of the packages that write_packages() lists: page, payload (null for revisits), payload_bytes,
    payload_digest, record_type and refers_to. A damaged record fails the job.

    The number of reading tasks follows the packages' size, about ``task_bytes`` each."""
    names = ("page", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to")
    kinds = (pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start, lengths in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, inner = _open_store(name)
                with store.open_input_file(inner) as file:
                    block, at, rows = read_range(file, start, sum(lengths)), 0, []
                for length in lengths:
                    rows.append(parse_record(block[at:at + length]))
                    at += length
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 names=list(names))

    size = packages.agg(F.sum("bytes")).first()[0] or 0
    tasks = max(packages.sparkSession.sparkContext.defaultParallelism, -(-size // task_bytes))
    # a range is a short row that stands for megabytes, so Spark must not join partitions by their size
    spread = record_ranges(packages, range_bytes=max(1, min(4 << 20, size // tasks))).repartition(tasks, "path", "start")
    return (spread.mapInArrow(run, "page string, payload binary, payload_bytes long, payload_digest string, "
                                   "record_type string, refers_to string")
            .withColumns({c: F.col(c).cast(key_type) for c in ("page", "refers_to")}))


def archive_and_read(pages: DataFrame, key: str = "page_id", payload: str = "html") -> DataFrame:
    """Write pages into packages in the shared checkpoint folder and read every record back.

    Null payloads count as empty, a null url becomes a name made from the key, and rows with a null
    or repeated key keep a record each."""
    folder = work_dir(pages.sparkSession, "archives")
    return read_packages(write_packages(mark_revisits(pages, key, payload), folder), pages.schema[key].dataType.simpleString())
