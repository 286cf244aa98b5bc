"""Phrases whose words belong together, mined from all documents of each language.

The first pass keeps no phrase texts, only 64-bit hashes of all runs of words. They
are dealt to hash partitions, where Misra-Gries summaries are merged: whenever a
summary holds more counters than its partition's mass divided by the threshold, all
are lowered until enough of them vanish. No run that is frequent enough can vanish.
The survivors set bits in a filter of fixed size, and the second pass counts exactly,
with their texts, the runs that the filter lets through.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedkeeper.llm.texts import WordTable, hashed, mixed, slices
from feedkeeper.session import checkpoint_root

#: Occurrences that make a phrase frequent, its most words, and the phrases reported for each language.
LEAST, LONGEST, TOP = 10, 3, 2000
#: A phrase goes if a longer one around it has at least this percentage of its occurrences.
INSIDE = 50
#: Bits of the filter's places: 16 MB, however many phrases there are.
FILTER_BITS = 27
#: Runs of words that a hash partition is to hold on average.
PARTITION_MASS = 8_000_000
#: Distinct runs that a task gathers before it passes them on: hashes in the first pass, texts in the second.
GATHERED, GATHERED_TEXTS = 1_000_000, 200_000
#: Counters in a row, so that Arrow batches of many rows stay small, and those that are merged at once.
ROW, MERGED = 256, 500_000

#: Parts of a language's phrases that are ranked apart before the best of all are.
SHARES = 64

#: A-Z in lower case; all that ends a piece becomes a full stop, which then stands in no word.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz.........")


class Runs:
    """The words of many texts with hashes of all runs of up to ``LONGEST`` of them that no piece ends in."""

    def __init__(self, texts: list[bytes], language: bytes, table: WordTable):
        self.words = b" . ".join(t.translate(PLAIN).replace(b".", b" . ") for t in texts).split()
        hashes = table(self.words)[:, 0]
        seed = np.uint64(hashed([language])[0])
        inside = hashes != hashed([b"."])[0]
        self.count = int(inside.sum())
        self.keys, self.starts = [], []
        total, whole = np.full(len(hashes), seed), np.ones(len(hashes), bool)
        for size in range(1, LONGEST + 1):
            n = max(len(hashes) - size + 1, 0)
            total = total[:n] * np.uint64(0x9E3779B97F4A7C15) + hashes[size - 1:]
            whole = whole[:n] & inside[size - 1:]
            starts = np.flatnonzero(whole)
            self.keys.append(mixed(total[starts] + np.uint64(size)))
            self.starts.append(starts)


def word_hashes() -> WordTable:
    return WordTable(lambda words: hashed(words)[:, None], 100_000)


def by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """A batch's texts (its second column) by language, a few megabytes at a time."""
    for part in slices(batch, 1):
        texts: dict[str, list[bytes]] = {}
        for language, text in zip(part.column(0).to_pylist(), part.column(1).cast(pa.binary()).to_pylist()):
            texts.setdefault(language, []).append(text)
        yield from texts.items()


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


class Summary:
    """A Misra-Gries summary of at most ``capacity`` counters."""

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge other counters. If too many remain, all are lowered by the first that has no room."""
        self.keys, self.counts = merged(np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts]))
        if len(self.keys) > self.capacity:
            place = len(self.keys) - self.capacity - 1
            excess = np.partition(self.counts, place)[place]
            self.lost += int(excess)
            kept = self.counts > excess
            self.keys, self.counts = self.keys[kept], self.counts[kept] - excess

    def frequent(self, least: int) -> np.ndarray:
        """The keys that may occur ``least`` times; each occurs at most ``lost`` times more often than it says."""
        return self.keys[self.counts + self.lost >= least]


def _summaries(texts: DataFrame, bits: int) -> DataFrame:
    """Counters of the runs in each task's texts: a row for each hash partition and piece, and rows of their mass."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_hashes()
        gathered: list[tuple[np.ndarray, np.ndarray]] = []
        fresh = 0

        def flush() -> pa.RecordBatch:
            keys, counts = merged(*map(np.concatenate, zip(*gathered)))
            bounds = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(1, np.uint64))
            rows, small = [], counts.astype(np.uint32)
            for part, (a, b) in enumerate(zip(bounds, np.append(bounds[1:], len(keys)))):
                if b > a:
                    rows.append((part, int(counts[a:b].sum()), None, None))
                    rows += [(part, None, keys[i:min(i + ROW, b)].tobytes(), small[i:min(i + ROW, b)].tobytes()) for i in range(a, b, ROW)]
            types = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]
            columns = list(zip(*rows)) or [()] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["part", "mass", "keys", "counts"])

        for batch in batches:
            for language, own in by_language(batch):
                keys = np.concatenate(Runs(own, language.encode(), table).keys)
                gathered.append(merged(keys, np.ones(len(keys), np.int64)))
                fresh += len(gathered[-1][0])
                if fresh > 2 * GATHERED:
                    gathered = [merged(*map(np.concatenate, zip(*gathered)))]
                    fresh = len(gathered[0][0])
                    if fresh > GATHERED:
                        yield flush()
                        gathered, fresh = [], 0
        if gathered:
            yield flush()

    return texts.mapInArrow(run, "part int, mass long, keys binary, counts binary")


def frequent_filter(texts: DataFrame, bits: int, least: int = LEAST) -> np.ndarray:
    """A bit for each place that the hash of a run with ``least`` occurrences can have; few others are set.

    The hash partitions hold 1 / 2**``bits`` of all hashes each. A partition's mass comes before
    its counters, so that its summary knows its capacity from the start.
    """
    dealt = _summaries(texts, bits).repartition("part").sortWithinPartitions("part", F.col("mass").asc_nulls_last())
    places = 1 << FILTER_BITS - bits

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, mass, summary = None, 0, None
        waiting: list[tuple[bytes, bytes]] = []

        def merge() -> None:
            keys, counts = (b"".join(x) for x in zip(*waiting))
            summary.add(np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.uint32).astype(np.int64))
            waiting.clear()

        def done() -> pa.RecordBatch:
            merge()
            found = np.zeros(places, bool)
            found[(summary.frequent(least) >> np.uint64(64 - FILTER_BITS)).astype(np.int64) % places] = True
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(found).tobytes()], pa.binary())], names=["part", "bits"])

        for batch in batches:
            for row, more, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if row != part:
                    if summary:
                        yield done()
                    part, mass, summary = row, 0, None
                if more is not None:
                    mass += more
                    continue
                if len(waiting) * ROW >= MERGED:
                    merge()
                summary = summary or Summary(mass // least + 1)
                waiting.append((keys, counts))
        if summary:
            yield done()

    whole = np.zeros((1 << bits, places // 8), np.uint8)
    for row in dealt.mapInArrow(run, "part int, bits binary").collect():
        whole[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return whole.reshape(-1)


def count_runs(texts: DataFrame, passed: np.ndarray, least: int = LEAST) -> DataFrame:
    """``lang, size, phrase, n``: exact counts of all runs of words that occur ``least`` times, and all words of a language as size 0."""
    shared = texts.sparkSession.sparkContext.broadcast(passed)
    names, types = ["lang", "size", "phrase", "n"], [pa.string(), pa.int32(), pa.string(), pa.int64()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, bits = word_hashes(), shared.value
        # Texts and counts of the runs met so far, by language, size and hash.
        known: dict[tuple[str, int], dict[int, list]] = {}

        def flush() -> pa.RecordBatch:
            rows = [(language, size, phrase.decode(errors="replace"), n) for (language, size), own in known.items() for phrase, n in own.values()]
            known.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 4, types)], names=names)

        for batch in batches:
            for language, own in by_language(batch):
                runs = Runs(own, language.encode(), table)
                known.setdefault((language, 0), {}).setdefault(0, [b"", 0])[1] += runs.count
                for size, (keys, starts) in enumerate(zip(runs.keys, runs.starts), 1):
                    place = (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                    kept = np.flatnonzero(bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1)
                    distinct, first, counts = np.unique(keys[kept], return_index=True, return_counts=True)
                    mine = known.setdefault((language, size), {})
                    for key, start, n in zip(distinct.tolist(), starts[kept[first]].tolist(), counts.tolist()):
                        if key in mine:
                            mine[key][1] += n
                        else:
                            mine[key] = [b" ".join(runs.words[start:start + size]), n]
                if sum(map(len, known.values())) > GATHERED_TEXTS:
                    yield flush()
        yield flush()

    found = texts.mapInArrow(run, "lang string, size int, phrase string, n long")
    return found.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))


def _words(a: int, b: int) -> Column:
    """The phrase's words from place ``a`` up to ``b`` (from 0)."""
    return F.array_join(F.slice(F.split("phrase", " "), a + 1, b - a), " ")


def score_phrases(counts: DataFrame) -> DataFrame:
    """``lang, size, phrase, a, l, r, score`` of each phrase, by the cut that scores lowest.

    A cut's parts are at least as frequent as the phrase, so ``counts`` holds them.
    """
    phrases = counts.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"))
    cuts = reduce(DataFrame.unionByName, [phrases.where(F.col("size") == size).select("*", F.lit(k).alias("k"), _words(0, k).alias("left"), _words(k, size).alias("right"))
                                          for size in range(2, LONGEST + 1) for k in range(1, size)])
    parts = counts.where("size > 0")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = "bigint(1000000 * cast(a as decimal(16)) * cast(a as decimal(15)) div (cast(l as decimal(19)) * cast(r as decimal(19))))"
    best = F.min(F.struct(F.expr(exact).alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "size", "phrase", "a").agg(best).select("lang", "size", "phrase", "a", "cut.l", "cut.r", "cut.score")


def outside_longer(phrases: DataFrame, inside: int = INSIDE) -> DataFrame:
    """The phrases without those that mostly occur inside one longer phrase."""
    within = reduce(DataFrame.unionByName, [phrases.where(F.col("size") == size).select("lang", _words(at, at + part).alias("phrase"), F.col("a").alias("around"))
                                            for size in range(3, LONGEST + 1) for part in range(2, size) for at in range(size - part + 1)])
    most = within.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    covered = F.coalesce(100 * F.col("around") >= inside * F.col("a"), F.lit(False))
    return phrases.join(most, ["lang", "phrase"], "left").where(~covered).drop("around")


def mine(docs: DataFrame, text: str = "text", lang: str = "lang", top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Null texts count as empty and a null language as ``und``. Other columns are not read.
    Of equal scores, the more frequent phrase comes first, then the one first in byte order.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # A run of words takes at least two bytes.
    mass = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) * LONGEST // 2
    bits = min(int(mass // PARTITION_MASS).bit_length(), FILTER_BITS - 3)
    counts = count_runs(texts, frequent_filter(texts, bits)).checkpoint()
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each share of a language first, so that no task sorts all phrases of a common one.
    ranked = outside_longer(score_phrases(counts).checkpoint()).withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
    for keys in (["lang", "share"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def mine_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of all documents."""
    return mine(spark.read.parquet(f"{folder}/documents.parquet"))
