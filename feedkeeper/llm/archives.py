"""Web archives packed in ZIP files: write pages as WARC records, and read records in place.

An archive holds two stored members: the records, each compressed on its own, and
an index of where each lies. Readers find both through the ZIP directory (ZIP64
included) and fetch only the bytes of the records they want.
"""

from __future__ import annotations

import gzip
import hashlib
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.session import checkpoint_root, new_work_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.txt"
#: Shorter payloads are always stored in full.
SHORTEST_SHARED = 100
#: Bytes of records after which a task starts another archive.
ARCHIVE_BYTES = 256 << 20


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it; ``file:/x``, ``file:///x`` and ``/x`` are one."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def _record(row: dict, when: str) -> bytes:
    """One compressed record; a revisit keeps the HTTP header of its payload but not the payload."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    block = http if revisit else http + payload
    url = (row["url"] or "").replace("\r", "%0D").replace("\n", "%0A")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if row['page_id'] is None else row['page_id']}>",
             f"WARC-Target-URI: {url}", f"WARC-Date: {when}", f"WARC-Payload-Digest: sha256:{row['digest']}", "Content-Type: application/http; msgtype=response"]
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
    return gzip.compress(head + block + b"\r\n\r\n", 1, mtime=0)


def _pack(target: fs.FileSystem, path: str, rows: Iterator[dict], when: str, limit: int) -> int:
    """Write records until the limit or the end; returns how many."""
    index, at = [], 0
    with target.open_output_stream(path) as stream, zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as archive:
        with archive.open(RECORDS, "w", force_zip64=True) as member:
            for row in rows:
                record = _record(row, when)
                member.write(record)
                index.append(f"{at} {len(record)}\n")
                at += len(record)
                if at >= limit:
                    break
        archive.writestr(INDEX, "".join(index))
    return len(index)


def write_archives(pages: DataFrame, folder: str, limit: int = ARCHIVE_BYTES) -> DataFrame:
    """Write each page (``page_id``, ``url``, ``html``) as a record; returns the archives' paths and record counts.

    Of pages with equal payloads of at least 100 bytes only the one with the least
    id is stored, the others refer to it. A null page has an empty payload. A task
    that runs again writes new files, and only those it reports are read.
    """
    checkpoint_root(pages.sparkSession)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    first = (rows.where(F.octet_length("payload") >= SHORTEST_SHARED).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(first, "digest", "left").select("page_id", "url", "payload", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))
    when = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        target, base = _located(folder)
        target.create_dir(base, recursive=True)
        todo = (row for batch in batches for part in range(0, batch.num_rows, 100) for row in batch.slice(part, 100).to_pylist())
        for row in todo:
            name = f"{uuid.uuid4().hex}.zip"
            n = _pack(target, f"{base}/{name}", chain([row], todo), when, limit)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": pa.array([n], pa.int64())})

    return rows.mapInArrow(write, "path string, records long").checkpoint()


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Start and size of each stored member of a ZIP file, from its central directory."""
    size = file.size()
    tail_at = max(0, size - 65_557)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    count, length, at = struct.unpack("<HII", tail[end + 10:end + 20])
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        wide = file.read_at(56, struct.unpack("<Q", tail[end - 12:end - 4])[0])
        count, length, at = struct.unpack("<QQQ", wide[32:56])
    directory, place, found = file.read_at(length, at), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, place + 10)
        packed, plain, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, place + 20)
        start, = struct.unpack_from("<I", directory, place + 42)
        name = directory[place + 46:place + 46 + n_name].decode()
        extra = directory[place + 46 + n_name:place + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, width = struct.unpack_from("<HH", extra)
            if kind == 1:  # the 64-bit values of those fields that are all ones
                values = iter(struct.unpack_from(f"<{width // 8}Q", extra, 4))
                plain, packed, start = (next(values) if x == 0xFFFFFFFF else x for x in (plain, packed, start))
            extra = extra[4 + width:]
        if method == zipfile.ZIP_STORED:
            head = file.read_at(30, start)
            found[name] = start + 30 + sum(struct.unpack_from("<HH", head, 26)), packed
        place += 46 + n_name + n_extra + n_comment
    return found


def _headers(lines: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode().split("\r\n")[1:])}


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse_record(record: bytes) -> dict:
    """A record's page, type and payload measures; those of a revisit come from its headers."""
    head, _, rest = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = _headers(head)
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    return {
        "page_id": _page(fields["warc-record-id"]), "url": fields["warc-target-uri"], "record_type": fields["warc-type"], "refers_to": _page(fields.get("warc-refers-to")),
        "payload_bytes": int(_headers(http)["content-length"]) if revisit else len(payload),
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
        "payload": None if revisit else payload,
    }


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives in ``path``, read by its place in the index."""
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    types = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                       ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                source, name = _located(path)
                with source.open_input_file(name) as file:
                    inside = members(file)
                    (start, _), (index_at, index_size) = inside[RECORDS], inside[INDEX]
                    places = [tuple(map(int, x.split())) for x in file.read_at(index_size, index_at).decode().splitlines()]
                    for k in range(0, len(places), 100):
                        yield pa.RecordBatch.from_pylist([parse_record(file.read_at(size, start + at)) for at, size in places[k:k + 100]], schema=types)

    return archives.select("path").mapInArrow(read, schema)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all pages into archives under the shared folder and list the records read back from them."""
    archives = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), new_work_dir(spark, "archives"))
    return read_archives(archives).drop("payload", "url")
