"""Run numpy code over whole texts, a bounded slice of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Text bytes handled at once; a longer text forms a slice of its own.
SLICE_BYTES = 2 << 20


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(docs: DataFrame, make: Callable[[], Callable[[list], Sequence]], fields: str,
              keep: Sequence[str | Column], text: str | Column = "text") -> DataFrame:
    """The ``keep`` columns with ``fields`` (DDL) computed from each whole text.

    ``make`` runs once in every task and returns the function that maps a list
    of UTF-8 texts (None for null) to one list or array per field.
    """
    chosen = docs.select(*keep, (F.col(text) if isinstance(text, str) else text).cast("string"))
    kept = chosen.schema.fields[:-1]
    schema = T.StructType([*kept, *T.StructType.fromDDL(fields).fields])
    width = len(kept)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute, arrow = make(), to_arrow_schema(schema)
        for batch in batches:
            for part in slices(batch, width):
                results = compute(part.column(width).cast(pa.binary()).to_pylist())
                new = [pa.array(x, type=f.type) for x, f in zip(results, list(arrow)[width:], strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:width], *new], schema=arrow)

    # Plain numbers as names, so that no two columns can clash on the way in.
    return chosen.toDF(*map(str, range(width + 1))).mapInArrow(run, schema)


def words_of(texts: list[bytes | None]) -> tuple[list[bytes], np.ndarray]:
    """All words between ASCII white space, and where each text's words begin (one more at the end)."""
    split = [t.split() if t else [] for t in texts]
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(x) for x in split], out=bounds[1:])
    return [w for x in split for w in x], bounds


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the rows between neighbouring bounds; empty stretches give 0."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.result_type(values.dtype, np.int64))
    np.cumsum(values, axis=0, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


class WordTable:
    """Remembers a row of values for each distinct word, so that each is computed once.

    ``compute`` maps a list of words to an array with a row for each. The table
    starts afresh when it holds more than ``limit`` words, which bounds memory.
    """

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray], limit: int = 300_000):
        self.compute, self.limit = compute, limit
        self.rows: dict[bytes, int] = {}
        self.values = compute([])

    def __call__(self, words: list[bytes]) -> np.ndarray:
        """The values of each word."""
        if len(self.rows) > self.limit:
            self.rows, self.values = {}, self.values[:0]
        found = np.fromiter(map(self.rows.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(found < 0)
        if len(unknown):
            new = list(dict.fromkeys([words[i] for i in unknown]))
            self.rows.update(zip(new, range(len(self.values), len(self.values) + len(new))))
            self.values = np.concatenate([self.values, self.compute(new)])
            found[unknown] = [self.rows[words[i]] for i in unknown]
        return self.values[found]


def remainder(column: str, by: int) -> Column:
    """crc32 of a column's text, modulo ``by``: a stable way to set rows aside."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % by


def sampled(rows: DataFrame, label: str, key: str, most: int | dict) -> DataFrame:
    """About ``most`` rows of each label (or as many as it says for the label), chosen by a hash of the key."""
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    scale = 1 << 30
    part = F.lit(0).cast("long")
    for value, n in counts.items():
        part = F.when(F.col(label) == F.lit(value), F.lit(min(scale, scale * (most[value] if isinstance(most, dict) else most) // n))).otherwise(part)
    return rows.where(F.pmod(F.xxhash64(F.col(key)), F.lit(scale)) < part)


_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit number."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hashed(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` neighbours, by their first place."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        total = total * _STEP + hashes[k:k + len(total)]
    return mixed(total)
