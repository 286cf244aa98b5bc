"""Remove passages that stand more than once in a corpus, by relative Lempel-Ziv parsing.

The corpus itself is the reference. It is indexed in blocks: runs of 35-word
windows that share an anchor, the window's run of 8 words with the least hash.
Equal windows have equal anchors, so a text is compared only with the blocks of
its own anchors. Parsing takes the longest factor of windows found in another
block, from left to right. Where a block matches only in part, at the ends of
factors, its windows are compared one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.llm.near_duplicates import text_key
from feedkeeper.llm.texts import hashed, map_texts, mixed, windows, words_of
from feedkeeper.session import checkpoint_root

WINDOW, ANCHOR = 35, 8
_REACH = WINDOW - ANCHOR + 1
_BASE = 0x9E3779B97F4A7C15


class Spans:
    """Hashes of any stretch of a sequence of word hashes."""

    def __init__(self, hashes: np.ndarray):
        def powers(base: int) -> np.ndarray:
            steps = np.full(len(hashes) + 1, base, np.uint64)
            steps[0] = 1
            return np.cumprod(steps, dtype=np.uint64)

        self.total = np.append(np.uint64(0), np.cumsum(mixed(hashes) * powers(_BASE)[:-1], dtype=np.uint64))
        self.back = powers(pow(_BASE, -1, 1 << 64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.total[ends] - self.total[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def _anchors(hashes: np.ndarray) -> np.ndarray:
    """For each window's start, the place of its anchor: the leftmost of the least hashes."""
    least = windows(hashes, ANCHOR)
    at, width = np.arange(len(least)), 1
    while width < _REACH:
        step = min(width, _REACH - width)
        later = least[step:] < least[:-step]
        at = np.where(later, at[step:], at[:-step])
        least = np.where(later, least[step:], least[:-step])
        width += step
    return at


def blocks(texts: list[bytes | None]) -> list[list]:
    """For each text its blocks: first window, number of windows, hash of the anchor and hash of the whole block."""
    words, bounds = words_of(texts)
    none = [[] for _ in texts]
    if len(words) < WINDOW:
        return [none, none, none, none]
    hashes = hashed(words)
    anchor = _anchors(hashes)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))[:len(anchor)]
    start = np.flatnonzero(np.arange(len(anchor)) + WINDOW <= bounds[owner + 1])
    new = np.ones(len(start), bool)
    new[1:] = (anchor[start[1:]] != anchor[start[:-1]]) | (owner[start[1:]] != owner[start[:-1]])
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(start)))
    first = start[first]
    keys = windows(hashes, ANCHOR)[anchor[first]].view(np.int64)
    whole = Spans(hashes)(first, first + size - 1 + WINDOW).view(np.int64)
    cuts = np.searchsorted(owner[first], np.arange(1, len(texts)))
    place = first - bounds[owner[first]]
    return [np.split(x, cuts) for x in (place.astype(np.int32), size.astype(np.int32), keys, whole)]


def factors(matches: list[dict] | None) -> list[tuple[int, int]]:
    """Parse a text into its factors (first word, end) from the windows found elsewhere, longest first from the left."""
    found = sorted({m["start"] + k for m in matches or () for k in range(_REACH) if m["windows"] >> k & 1})
    parsed: list[tuple[int, int]] = []
    for at in found:
        if parsed and at == parsed[-1][1] - WINDOW + 1:
            parsed[-1] = parsed[-1][0], at + WINDOW
        else:
            parsed.append((at, at + WINDOW))
    return parsed


def repeated_windows(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For each distinct text with repeated windows, its ``text_key`` and ``matches``.

    A match is a block's first window and the bits of those of its windows that
    start somewhere else too, in the same text or another. Groups of any size are
    counted, never gathered.
    """
    checkpoint_root(docs.sparkSession)
    parts = map_texts(docs, lambda: blocks, "start array<int>, size array<int>, anchor array<long>, block array<long>", [text_key(text, key).alias("text_key")], text)
    rows = parts.select("text_key", F.explode(F.arrays_zip("start", "size", "anchor", "block")).alias("b")).select("text_key", "b.*")
    shared = (rows.groupBy("anchor").agg(F.count("*").alias("n"), F.min("block").alias("low"), F.max("block").alias("high"))
              .where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("differ")).checkpoint())
    # Read back from its own table, so that adaptive execution can split the rows of a very common anchor.
    touched = rows.join(shared, "anchor").drop("anchor").groupBy("text_key", "start", "size", "block", "differ").agg(F.count("*").alias("n")).checkpoint()
    index = (touched.where("differ").groupBy("block").agg(F.sum("n").alias("n"), F.min(F.struct("text_key", "start", "size")).alias("at"))
             .groupBy("at.text_key").agg(F.collect_list(F.struct("block", "n", "at.start", "at.size")).alias("blocks")))
    sources = docs.select(text_key(text, key).alias("text_key"), F.col(text).alias("words")).join(index.select("text_key"), "text_key", "left_semi").dropDuplicates(["text_key"])

    def compare(batches):
        for batch in batches:
            out = [[], [], []]
            for words, own in zip(batch.column(0), batch.column(1)):
                spans = Spans(hashed(words.as_py().encode().split()))
                for b in own.as_py():
                    starts = np.arange(b["start"], b["start"] + b["size"])
                    for column, value in zip(out, (b["block"], b["n"], spans(starts, starts + WINDOW).view(np.int64))):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(out, (pa.int64(), pa.int64(), pa.list_(pa.int64())))], names=["block", "n", "hashes"])

    single = sources.join(index, "text_key").select("words", "blocks").mapInArrow(compare, "block long, n long, hashes array<long>").checkpoint()
    single = single.select("block", "n", F.posexplode("hashes").alias("k", "window"))
    again = single.groupBy("window").agg(F.sum("n").alias("times")).where("times > 1").select("window")
    partly = single.join(again, "window").groupBy("block").agg(F.expr("bit_or(shiftleft(1L, k))").alias("windows")).checkpoint()
    whole = touched.where("not differ").select("text_key", "start", F.expr("shiftleft(1L, size) - 1").alias("windows"))
    part = touched.where("differ").join(partly, "block").select("text_key", "start", "windows")
    return whole.union(part).groupBy("text_key").agg(F.collect_list(F.struct("start", "windows")).alias("matches"))


def remove_repeats(docs: DataFrame, keep: list[str], text: str = "text", key: str = "doc_id") -> DataFrame:
    """``keep`` with each text's number of words, how many lie in repeated windows, and the other words joined by spaces.

    Null, empty and short texts lose nothing; the kept words of a null text are an empty string.
    """
    found = repeated_windows(docs, text, key)
    joined = docs.select(*keep, F.col(text).alias("_text"), text_key(text, key).alias("text_key")).join(found, "text_key", "left")
    width = len(keep)
    schema = joined.select(*keep).schema.add("n_words", "long").add("n_removed", "long").add("kept", "string")

    def cut(batches):
        for batch in batches:
            out = [[], [], []]
            for words, matches in zip(batch.column(width), batch.column(width + 1)):
                words = (words.as_py() or "").encode().split()
                n, parts, at = len(words), [], 0
                for start, end in factors(matches.as_py()):
                    parts += words[at:start]
                    at = max(at, end)
                parts += words[at:]
                for column, value in zip(out, (n, n - len(parts), b" ".join(parts).decode())):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.string())], names=schema.names)

    return joined.select(*keep, "_text", "matches").toDF(*map(str, range(width + 2))).mapInArrow(cut, schema)


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeats(docs, ["doc_id"]).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
