"""Find benchmark items in documents by greedy string tiling.

Documents that share runs of words with an item are tiled against it: the
longest common runs not yet marked are found with running hashes and marked,
again and again. What share of the item the tiles cover does not depend on their
order, so a passage whose sentences were moved about is found as well.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.llm.texts import hashed, map_texts, windows, words_of
from feedkeeper.session import checkpoint_root

#: Words of the shortest tile, and the share of an item's words in tiles that makes a leak.
SHORTEST, COVERED = 5, 0.5
#: Benchmark items held by the tasks at once; more are handled in several passes.
BLOCK = 20_000

STEP = np.uint64(0x9E3779B97F4A7C15)

Tile = tuple[int, int, int]


class Hashes:
    """Running hashes of a text's words, from which the hash of any run of them follows."""

    def __init__(self, words: np.ndarray):
        self.steps = np.cumprod(np.append(np.uint64(1), np.full(len(words), STEP)), dtype=np.uint64)
        # Sums of the first words, each times the step to the power of its place.
        self.heads = np.cumsum(np.append(np.uint64(0), words * self.steps[:len(words)]), dtype=np.uint64)
        self.taken = np.zeros(len(words) + 1, np.int64)

    def free(self, size: int) -> np.ndarray:
        """First places of the runs of ``size`` words of which none is marked."""
        return np.flatnonzero(self.taken[size:] == self.taken[:len(self.taken) - size])

    def runs(self, size: int, starts: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """Hashes of the runs at these places, moved to the last place that ``steps`` has."""
        return (self.heads[starts + size] - self.heads[starts]) * steps[len(steps) - 1 - starts]

    def mark(self, start: int, size: int) -> None:
        marked = np.diff(self.taken)
        marked[start:start + size] = 1
        np.cumsum(marked, out=self.taken[1:])


def _common(item: Hashes, text: Hashes, size: int) -> tuple[int, int] | None:
    """The first places of a run of ``size`` unmarked words that both have, if there is one."""
    ours, theirs = item.free(size), text.free(size)
    if not len(ours) or not len(theirs):
        return None
    steps = max(item.steps, text.steps, key=len)
    keys, others = item.runs(size, ours, steps), text.runs(size, theirs, steps)
    both = np.flatnonzero(np.isin(keys, others))
    return (int(ours[both[0]]), int(theirs[np.flatnonzero(others == keys[both[0]])[0]])) if len(both) else None


def tile(item: np.ndarray, text: np.ndarray, shortest: int = SHORTEST) -> list[Tile]:
    """Cover the item with the longest runs that also stand in the text; each word is used once on either side.

    A run's length is found by halving, as every part of a common run is common, too. So
    texts that repeat a few words over and over take no longer than others.
    """
    ours, theirs = Hashes(item), Hashes(text)
    tiles: list[Tile] = []
    longest = min(len(item), len(text))
    while True:
        low, high, place = shortest - 1, longest, None
        while low < high:
            middle = (low + high + 1) // 2
            found = _common(ours, theirs, middle)
            low, high, place = (middle, high, found) if found else (low, middle - 1, place)
        if place is None:
            return tiles
        longest = low
        tiles.append((low, *place))
        ours.mark(place[0], low)
        theirs.mark(place[1], low)


def plain(text: bytes) -> bytes:
    """The text in lower case, in every script; items and documents are both read so."""
    return text.lower() if text.isascii() else text.decode().lower().encode()


class Benchmark:
    """Items with an index of their runs of words. Items of fewer than ``SHORTEST`` words are looked up as one run."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        self.words = [hashed(plain((t or "").encode()).split()) for _, t in items]
        seeds = [windows(w, SHORTEST) for w in self.words]
        keys = np.concatenate([*seeds, np.zeros(0, np.uint64)])
        owner = np.repeat(np.arange(len(items)), [len(s) for s in seeds])
        place = np.concatenate([*(np.arange(len(s)) for s in seeds), np.zeros(0, np.int64)]).astype(np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.owner, self.place = keys[order], owner[order], place[order]
        self.short = [{int(windows(w, size)[0]): i for i, w in enumerate(self.words) if len(w) == size} for size in range(1, SHORTEST)]
        self.equal: dict[bytes, list[int]] = {}
        for i, w in enumerate(self.words):
            if 0 < len(w) < SHORTEST:
                self.equal.setdefault(w.tobytes(), []).append(i)
        self.seen = np.zeros(1 << 22, bool)
        self.seen[(self.keys >> np.uint64(42)).astype(np.int64)] = True

    def leaks(self, words: np.ndarray, runs: np.ndarray) -> list[dict]:
        """The items that a text covers. Only items whose shared runs reach the limit are tiled, since tiles lie within them."""
        found = []
        for size, items in enumerate(self.short, 1):
            if items:
                wanted = np.fromiter(items, np.uint64, len(items))
                for key in wanted[np.isin(wanted, windows(words, size))].tolist():
                    found += [{"item_id": self.ids[i], "covered": 1.0, "tiles": 1} for i in self.equal[self.words[items[key]].tobytes()]]
        hits = np.unique(runs[self.seen[(runs >> np.uint64(42)).astype(np.int64)]])
        low, high = np.searchsorted(self.keys, hits, "left"), np.searchsorted(self.keys, hits, "right")
        at = np.concatenate([*(np.arange(a, b) for a, b in zip(low, high) if b > a), np.zeros(0, np.int64)]).astype(np.int64)
        for owner in np.unique(self.owner[at]).tolist():
            item = self.words[owner]
            shared = np.zeros(len(item), bool)
            for start in self.place[at[self.owner[at] == owner]].tolist():
                shared[start:start + SHORTEST] = True
            if shared.sum() >= COVERED * len(item):
                tiles = tile(item, words)
                share = sum(t[0] for t in tiles) / len(item)
                if share >= COVERED:
                    found.append({"item_id": self.ids[owner], "covered": share, "tiles": len(tiles)})
        return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, keep: list, text: str = "text") -> DataFrame:
    """``keep`` with ``leaks``: the benchmark items that cover each text's words, in one list for each row.

    Null and empty texts and items leak nothing. Each pass over the documents
    holds ``BLOCK`` items, so a benchmark of any size is handled.
    """
    blocks = -(-benchmark.count() // BLOCK) or 1
    numbered = benchmark.select("item_id", "text").withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    found = docs.select(*keep, F.col(text).alias("_text"), F.array().cast("array<struct<item_id:long,covered:double,tiles:int>>").alias("leaks"))
    kept = [c for c in found.columns if c not in ("_text", "leaks")]
    for block in range(blocks):
        items = [(r["item_id"], r["text"]) for r in numbered.where(F.col("block") == block).collect()]
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def make(shared=shared):
            index = Benchmark(shared.value)

            def run(texts):
                words, bounds = words_of([t and plain(t) for t in texts])
                hashes = hashed(words)
                runs = windows(hashes, SHORTEST)
                result = []
                for a, b in zip(bounds[:-1], bounds[1:]):
                    result.append(index.leaks(hashes[a:b], runs[a:max(a, b - SHORTEST + 1)]))
                return [result]

            return run

        found = map_texts(found, make, "more array<struct<item_id:long,covered:double,tiles:int>>", [*kept, "_text", "leaks"], "_text")
        found = found.select(*kept, "_text", F.concat("leaks", "more").alias("leaks"))
        if blocks > 1:
            # Tasks then hold the index of one block at a time.
            checkpoint_root(docs.sparkSession)
            found = found.checkpoint()
    return found.drop("_text")


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of its words that were found."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    found = find_leaks(docs, benchmark, ["doc_id"])
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
