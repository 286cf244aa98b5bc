"""Whole gzip files of a landing folder: a file is read to its end or not at all."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.functions import layout
from feedkeeper.sinks.files import file_system

FILE_LINES = "source_path string, line_no int, line string, readable boolean"
#: Bytes unpacked at once, and lines in a batch.
CHUNK, BATCH_LINES = 1 << 20, 10_000


def unpacked(data: bytes) -> Iterator[bytes]:
    """The content of a gzip file, which may have several members, piece by piece.

    Raises ``zlib.error`` if the file is damaged or ends too early."""
    while True:
        member = zlib.decompressobj(wbits=31)
        while not member.eof:
            piece = member.decompress(data, CHUNK)
            data = member.unconsumed_tail
            if not piece and not data and not member.eof:
                raise zlib.error("the file ends too early")
            yield piece
        data = member.unused_data.lstrip(b"\0")
        if not data:
            return


def readable(data: bytes) -> bool:
    try:
        for _ in unpacked(data):
            pass
    except zlib.error:
        return False
    return True


def lines(data: bytes) -> Iterator[bytes]:
    """The physical lines; a line end at the end of the file starts no further one."""
    rest = b""
    for piece in unpacked(data):
        *whole, rest = (rest + piece).split(b"\n")
        yield from whole
    if rest:
        yield rest


def find_files(spark: SparkSession, roots: str, dates: Iterable[str], datasets: Iterable[str]) -> list[str]:
    """Patterns of the datasets' files on those dates that have any, below the landing roots that ``roots`` matches."""
    found = []
    for date in dates:
        for dataset in datasets:
            pattern = f"{roots.rstrip('/')}/date={date}/hour=*/{dataset}.json.gz"
            fs, path = file_system(spark, pattern)
            if fs.globStatus(path):
                found.append(pattern)
    return found


def read_files(spark: SparkSession, patterns: list[str]) -> DataFrame:
    """Every file's lines with the columns of a feed, after a row with ``line_no`` 0 that says whether it is ``readable``.

    A file that is cut or damaged has only that row. Files in folders that are no hour
    from 0 to 23 are left out. A file is held packed by one task, of at most 2 GB.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in FILE_LINES.split(", ")]
        types = [pa.string(), pa.int32(), pa.string(), pa.bool_()]

        def batch_of(path: str, first: int, found: list, good: bool) -> pa.RecordBatch:
            columns = [[path] * len(found), range(first, first + len(found)), found, [good] * len(found)]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = content.as_py()
                good = readable(data)
                yield batch_of(path, 0, [None], good)
                number, held = 1, []
                for line in lines(data) if good else ():
                    held.append(line.decode(errors="replace"))
                    if len(held) == BATCH_LINES:
                        yield batch_of(path, number, held, good)
                        number, held = number + len(held), []
                if held:
                    yield batch_of(path, number, held, good)

    if not patterns:
        found = spark.createDataFrame([], FILE_LINES)
    else:
        files = spark.read.format("binaryFile").load(patterns)
        hour = layout.hour_value(F.regexp_extract("path", r"/hour=([^/]*)/", 1))
        found = files.where(hour.isNotNull()).select("path", "content").mapInArrow(run, FILE_LINES)
    return found.select("source_path", F.regexp_extract("source_path", r"/date=([^/]*)/", 1).alias("feed_date"),
                        F.regexp_extract("source_path", r"/hour=([^/]*)/", 1).alias("feed_hour"), "line_no", "line", "readable")
