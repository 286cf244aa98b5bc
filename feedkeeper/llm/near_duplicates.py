"""Near-duplicate documents by ProbMinHash signatures of weighted word shingles.

A signature register keeps the shingle whose random arrival, at a rate of its
count, comes first. Two texts agree in a register with a chance equal to their
probability Jaccard similarity. Bands of registers propose pairs; whole texts
verify them; verified pairs form classes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.llm.components import components
from feedkeeper.llm.texts import hashed, map_texts, mixed, windows, words_of
from feedkeeper.session import checkpoint_root

SHINGLE, SIMILAR = 5, 0.8
#: A pair at the limit shares one of 24 bands of 4 registers with a chance above 0.99999.
BANDS, BAND_SIZE = 24, 4
REGISTERS = BANDS * BAND_SIZE
#: Text bytes in a block of a bucket, and the least that a text counts for.
BLOCK_BYTES, LEAST_BYTES = 4 << 20, 16 << 10
#: Cells of the matrices that compare a block's texts.
CELLS = 4 << 20


def shingles(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles: text number, hash and count. Shorter texts are one shingle of all their words."""
    words, bounds = words_of(texts)
    hashes = hashed(words)
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(texts)), np.maximum(sizes - SHINGLE + 1, 0))
    runs = windows(hashes, SHINGLE)
    starts = np.flatnonzero(np.arange(len(hashes)) + SHINGLE <= np.repeat(bounds[1:], sizes))
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    whole = np.array([windows(hashes[bounds[i]:bounds[i + 1]], sizes[i])[0] for i in short], np.uint64)
    owner, keys = np.concatenate([owner, short]), np.concatenate([runs[starts], whole])
    order = np.lexsort((keys, owner))
    owner, keys = owner[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (keys[1:] != keys[:-1])
    first = np.flatnonzero(new)
    return owner[first], keys[first], np.diff(np.append(first, len(keys)))


def signatures(texts: list[bytes | None]) -> np.ndarray:
    """The shingle in every register of each text (0 for texts without words).

    A shingle sends points to random registers, with exponential gaps. It stops
    when its time is past all of the text's registers, as no later point can win.
    """
    owner, keys, counts = shingles(texts)
    first = np.full(len(texts) * REGISTERS, np.inf)
    winner = np.zeros(len(first), np.uint64)
    time, state = np.zeros(len(keys)), keys.copy()
    while len(keys):
        state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52) / counts
        register = owner * REGISTERS + (mixed(state ^ keys) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(first, register, time)
        won = first[register] == time
        winner[register[won]] = keys[won]
        alive = time < first.reshape(-1, REGISTERS).max(1)[owner]
        owner, keys, counts, time, state = owner[alive], keys[alive], counts[alive], time[alive], state[alive]
    return winner.reshape(-1, REGISTERS)


def bands(texts: list[bytes | None]) -> list[list]:
    """One bucket for each band of each text; none for texts without words."""
    registers = signatures(texts).reshape(len(texts), BANDS, BAND_SIZE)
    total = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), registers.shape[:2]).copy()
    for k in range(BAND_SIZE):
        total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + registers[:, :, k])
    empty = registers[:, 0, 0] == 0
    return [[[] if none else row for none, row in zip(empty, total.view(np.int64))]]


def similarity(a: bytes, b: bytes) -> float:
    """The exact probability Jaccard similarity of two texts' shingle counts."""
    owner, keys, counts = shingles([a, b])
    all_keys, at = np.unique(keys, return_inverse=True)
    x, y = (np.bincount(at[owner == i], counts[owner == i], len(all_keys)) for i in (0, 1))
    with np.errstate(divide="ignore"):
        ratio = np.where(y > 0, x / np.maximum(y, 1), np.inf)
    order = np.argsort(ratio, kind="stable")
    x, y, ratio = x[order], y[order], ratio[order]
    upto = np.searchsorted(ratio, ratio, side="right")
    ys, xs = np.append(0, np.cumsum(y)), np.append(0, np.cumsum(x))
    both = (x > 0) & (y > 0)
    return float((1 / ((xs[-1] - xs[upto[both]]) / x[both] + ys[upto[both]] / y[both])).sum())


def most_similar(texts: list[bytes]) -> np.ndarray:
    """An upper bound of the similarity of every two texts; exact where no shingle repeats within a text.

    With s and t the shares of either text's shingles that the other one has too,
    the probability Jaccard similarity is at most st / (s + t - st).
    """
    owner, keys, counts = shingles(texts)
    weights = counts / np.maximum(np.bincount(owner, counts, len(texts)), 1)[owner]
    _, column, spread = np.unique(keys, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(spread[column] > 1)
    shared = shared[np.argsort(column[shared], kind="stable")]
    owner, weights = owner[shared], weights[shared]
    column = np.unique(column[shared], return_inverse=True)[1]
    share = np.zeros((len(texts), len(texts)), np.float32)
    width = max(1, CELLS // len(texts))
    for start in range(0, int(column.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(texts), width), np.float32)
        part[owner[a:b], column[a:b] - start] = weights[a:b]
        share += part @ (part > 0).astype(np.float32).T
    both = share * share.T
    return both / np.maximum(share + share.T - both, 1e-9)


def links(texts: list[bytes], roots: list[bytes]) -> list[tuple[bytes, bytes]]:
    """Pairs of roots that similar texts join; as few as join all that belong together."""
    above = {root: root for root in roots}

    def top(root: bytes) -> bytes:
        while above[root] != root:
            above[root] = root = above[above[root]]
        return root

    found = []
    # The margin is for the rounding of the bound.
    for i, row in enumerate(most_similar(texts) >= SIMILAR - 1e-4):
        for j in np.flatnonzero(row[:i]):
            a, b = top(roots[i]), top(roots[j])
            if a != b and similarity(texts[i], texts[j]) >= SIMILAR:
                above[max(a, b)] = min(a, b)
                found.append((a, b))
    return found


def remaining_links(rows: DataFrame, ends: DataFrame, texts: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs of roots (``a``, ``b``) joined by similar texts of one bucket, neither of which is an end of it.

    A bucket's texts are dealt into blocks of bounded size, and every two blocks
    are compared. Blocks of the bucket's largest class are not compared with each
    other, so that a few other texts beside many copies cost little.
    """
    weight = F.greatest(F.octet_length("words"), F.lit(LEAST_BYTES)).cast("long").alias("weight")
    known = texts.select("text_key", weight).join(roots, "text_key", "left").select("text_key", "weight", F.coalesce("root", "text_key").alias("root"))
    inner = rows.join(ends, "bucket").where("text_key != low and text_key != high").select("bucket", "text_key").distinct()
    members = inner.join(known, "text_key").checkpoint()
    parts = members.groupBy("bucket", "root").agg(F.sum("weight").alias("weight"))
    open_buckets = (parts.groupBy("bucket").agg(F.count("root").alias("n"), F.sum("weight").alias("all"), F.max(F.struct("weight", "root")).alias("main")).where("n > 1")
                    .select("bucket", F.col("main.root").alias("main"), F.ceil((F.col("all") - F.col("main.weight")) / BLOCK_BYTES).alias("others"),
                            F.ceil(F.col("main.weight") / BLOCK_BYTES).alias("mains")).checkpoint())
    spread = F.xxhash64("text_key")
    block = F.when(F.col("root") == F.col("main"), F.col("others") + F.pmod(spread, "mains")).otherwise(F.pmod(spread, "others"))
    # Blocks below ``others`` meet all blocks, those of the largest class only these.
    partners = F.sequence(F.lit(0).cast("long"), F.when(F.col("block") < F.col("others"), F.col("others") + F.col("mains")).otherwise(F.col("others")) - 1)
    dealt = (members.join(open_buckets, "bucket").withColumn("block", block).withColumn("partner", F.explode(partners)).where("block != partner")
             .select("bucket", F.least("block", "partner").alias("one"), F.greatest("block", "partner").alias("two"), "text_key", "root"))

    def compare(table: pa.Table) -> pa.Table:
        pairs = links([x.encode() for x in table["words"].to_pylist()], table["root"].to_pylist())
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.binary()), "b": pa.array([b for _, b in pairs], pa.binary())})

    return dealt.join(texts, "text_key").groupBy("bucket", "one", "two").applyInArrow(compare, "a binary, b binary")


def text_key(text: str = "text", key: str = "doc_id") -> Column:
    """Equal for equal texts; null texts are told apart by their document's id."""
    return F.unhex(F.md5(F.coalesce(F.concat(F.lit("t"), text), F.concat(F.lit("n"), F.coalesce(F.col(key).cast("string"), F.lit(""))))))


def classes(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each distinct text's ``text_key`` with ``holder``, the least id that has it, and ``class_id``, the least id in its class.

    In every bucket each text is first compared with the least and the greatest
    text key only, which joins large groups of copies at the cost of their size.
    Then the texts of a bucket that are not yet in one class are compared with
    each other.
    """
    checkpoint_root(docs.sparkSession)
    marked = map_texts(docs, lambda: bands, "buckets array<long>", [F.col(key).alias("id"), text_key(text, key).alias("text_key")], text).checkpoint()
    holders = marked.groupBy("text_key").agg(F.min("id").alias("holder"))
    rows = marked.select("text_key", F.explode("buckets").alias("bucket"))
    ends = rows.groupBy("bucket").agg(F.min("text_key").alias("low"), F.max("text_key").alias("high")).where("low != high").checkpoint()
    pairs = (rows.join(ends, "bucket").select(F.col("text_key").alias("a"), F.explode(F.array("low", "high")).alias("b"))
             .where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint())
    needed = pairs.select(F.explode(F.array("a", "b")).alias("text_key")).distinct()
    texts = (docs.select(text_key(text, key).alias("text_key"), F.col(text).alias("words")).join(needed, "text_key", "left_semi")
             .dropDuplicates(["text_key"]).checkpoint())
    compared = (pairs.join(texts.select(F.col("text_key").alias("a"), F.col("words").alias("one")), "a")
                .join(texts.select(F.col("text_key").alias("b"), F.col("words").alias("other")), "b"))

    def verify(batches):
        for batch in batches:
            near = [similarity(x.as_py().encode(), y.as_py().encode()) >= SIMILAR for x, y in zip(batch.column("one"), batch.column("other"))]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    edges = compared.select("a", "b", "one", "other").mapInArrow(verify, "a binary, b binary")
    roots = components(edges).withColumnRenamed("node", "text_key")
    joined = components(remaining_links(rows, ends, texts, roots)).select(F.col("node").alias("root"), F.col("root").alias("above"))
    grouped = holders.join(roots, "text_key", "left").withColumn("root", F.coalesce("root", "text_key")).join(joined, "root", "left")
    grouped = grouped.select("text_key", "holder", F.coalesce("above", "root").alias("root")).checkpoint()
    least = grouped.groupBy("root").agg(F.min("holder").alias("class_id"))
    return grouped.join(least, "root").select("text_key", "holder", "class_id")


def drop_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One document of each class: the one with the least id. Of null texts one for each id stays."""
    first = classes(docs, text, key).where(F.col("holder").eqNullSafe(F.col("class_id"))).groupBy("class_id").agg(F.min("text_key").alias("text_key"))
    # The id spreads a text's many copies over the tasks, of which only those of the first id are left.
    row = F.concat_ws("/", F.hex("text_key"), F.col("id").cast("string"))
    own = docs.withColumn("_row", F.concat_ws("/", F.hex(text_key(text, key)), F.col(key).cast("string")))
    chosen = first.select("text_key", F.col("class_id").alias("id")).select(row.alias("_row"))
    return own.join(chosen, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def classify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the least document id of its class of near copies."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    own = docs.select("doc_id", text_key().alias("text_key"))
    return own.join(classes(docs), "text_key").select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("first"))
