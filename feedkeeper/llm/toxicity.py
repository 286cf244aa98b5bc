"""Toxicity scores from subword embeddings.

A word is the mean of the vectors of its character n-grams, a passage the mean
of its words, and a softmax over the passage vector tells toxic from clean.
Vectors and softmax are trained together, so a misspelling shares most of its
n-grams, and so its meaning, with the word it hides. A text scores as its most
toxic passage, however long the rest is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.llm.texts import WordTable, map_texts, remainder, sampled, words_of

GRAMS = (3, 4, 5)
BUCKETS = 1 << 19
WIDTH = 4
#: Words in a passage.
PASSAGE = 10
#: Labelled documents taken of each class (about; chosen by a hash of the id).
SAMPLE = {1: 600, 0: 1500}
THRESHOLD = 0.3


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all character n-grams of the words in lower case, and the word of each."""
    marked = [f"\x02{w.decode().lower()}\x03" for w in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.array([len(w) for w in marked], np.int64)
    word = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    ends, buckets, owners = np.zeros(len(codes), np.uint64), [], []
    for n in range(1, max(GRAMS) + 1):
        ends[1:] = ends[:-1]
        ends = ends * np.uint64(0x9E3779B97F4A7C15) + codes + np.uint64(1)
        if n in GRAMS:
            whole = place >= n - 1
            buckets.append(((ends[whole] * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(40)).astype(np.int64) % BUCKETS)
            owners.append(word[whole])
    return np.concatenate(buckets), np.concatenate(owners)


@dataclass
class ToxicityModel:
    """``weights`` holds each n-gram's vector times the softmax weights; ``slope`` and ``offset`` calibrate the highest passage."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def words(self, words: list[bytes]) -> np.ndarray:
        """What each word adds to the evidence of its passage."""
        if not words:
            return np.zeros(0)
        buckets, owners = subwords(words)
        return np.bincount(owners, self.weights[buckets], len(words)) / np.maximum(1, np.bincount(owners, minlength=len(words)))

    def highest(self, table: WordTable, texts: list[bytes | None]) -> np.ndarray:
        """Evidence of the most toxic passage of each text; NaN for texts without words."""
        words, bounds = words_of(texts)
        total = np.concatenate([[0.0], np.cumsum(table(words))])
        ends = np.arange(1, len(words) + 1)
        starts = np.maximum(ends - PASSAGE, np.repeat(bounds[:-1], np.diff(bounds)))
        passages = (total[ends] - total[starts]) / PASSAGE
        result = np.full(len(texts), np.nan)
        full = np.flatnonzero(np.diff(bounds))
        if len(full):
            result[full] = np.maximum.reduceat(passages, bounds[full])
        return result

    def scores(self, table: WordTable, texts: list[bytes | None]) -> np.ndarray:
        """Probability of toxicity; 0 for texts without words."""
        return np.nan_to_num(1 / (1 + np.exp(-self.slope * self.highest(table, texts) - self.offset)))


def _learn(texts: list[bytes], toxic: np.ndarray, steps: int = 10, rate: float = 0.04) -> np.ndarray:
    """Train vectors and softmax on all passages; returns the evidence of each n-gram.

    The first vector component starts as the log-odds of an n-gram's documents, so
    that passages can be told apart from the first step: a toxic document's most
    suspicious passage counts as toxic and those that look clean count as clean.
    """
    words, bounds = words_of(texts)
    known = {w: i for i, w in enumerate(dict.fromkeys(words))}
    tokens = np.fromiter(map(known.get, words), np.int64, len(words))
    buckets, owners = subwords(list(known))
    grams = np.maximum(1, np.bincount(owners, minlength=len(known)))
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    place = np.arange(len(words)) - bounds[owner]
    _, first, passage = np.unique(owner * (1 << 32) + place // PASSAGE, return_index=True, return_inverse=True)
    document = owner[first]
    bad = toxic[document] == 1
    seen = np.unique(owner * len(known) + tokens)
    share = np.where(toxic == 1, 1 / max(1, toxic.sum()), 0) - np.where(toxic == 0, 1 / max(1, (toxic == 0).sum()), 0)
    by_word = [np.bincount(seen % len(known), np.maximum(sign * share[seen // len(known)], 0), len(known)) for sign in (1, -1)]
    often = [np.bincount(buckets, x[owners], BUCKETS) + 0.01 for x in by_word]
    random = np.random.default_rng(7)
    params = [random.normal(0, 0.1, (WIDTH, BUCKETS)), random.normal(0, 1, (WIDTH, 2)), np.array([1.0, -1.0])]
    params[0][0] = np.log(often[0] / often[1])
    params[1][0] = -PASSAGE / 2, PASSAGE / 2
    moves = [np.zeros_like(p) for p in params]

    def spread(index, values, size):
        return np.stack([np.bincount(index, row, size) for row in values])

    for step in range(1, steps + 1):
        vectors, softmax, bias = params
        word = spread(owners, vectors[:, buckets], len(known)) / grams
        bag = spread(passage, word[:, tokens], len(first)) / PASSAGE
        evidence = (softmax[:, 1] - softmax[:, 0]) @ bag + bias[1] - bias[0]
        most = np.full(len(texts), -np.inf)
        np.maximum.at(most, document, evidence)
        positive = bad & (evidence >= most[document])
        negative = ~bad | (~positive & (evidence < 0))
        chance = 1 / (1 + np.exp(-evidence))
        share = positive / max(1, 2 * positive.sum()) + negative / max(1, 2 * negative.sum())
        error = np.outer([-1.0, 1.0], (chance - positive) * share)
        back = softmax @ error / PASSAGE
        word_back = spread(tokens, back[:, passage], len(known)) / grams
        grads = [spread(buckets, word_back[:, owners], BUCKETS), bag @ error.T, error.sum(1)]
        for p, g, m, size in zip(params, grads, moves, (rate * PASSAGE**2, 0.1, 0.1)):
            m *= 0.8
            m -= size * g
            p += m
    return (params[1][:, 1] - params[1][:, 0]) @ params[0]


def _calibrate(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits the labels, with smoothed targets."""
    centre, scale = evidence.mean(), evidence.std() + 1e-9
    x = np.stack([(evidence - centre) / scale, np.ones(len(evidence))], 1)
    n = toxic.sum()
    target = np.where(toxic == 1, (n + 1) / (n + 2), 1 / (len(toxic) - n + 2))
    curve = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-x @ curve))
        curve -= np.linalg.solve((x.T * (chance * (1 - chance))) @ x + 1e-3 * np.eye(2), x.T @ (chance - target) + 1e-3 * curve)
    return float(curve[0] / scale), float(curve[1] - curve[0] * centre / scale)


def fit(texts: list[bytes], toxic: np.ndarray) -> ToxicityModel | None:
    """A model from labelled texts; None unless both labels occur. A quarter of them only calibrates."""
    aside = np.arange(len(texts)) % 4 == 3
    if len(set(toxic[~aside])) < 2:
        return None
    model = ToxicityModel(_learn([t for t, a in zip(texts, aside) if not a], toxic[~aside]))
    evidence = model.highest(WordTable(model.words), texts)
    used = ~np.isnan(evidence) & (aside if len(set(toxic[aside])) == 2 else True)
    model.slope, model.offset = _calibrate(evidence[used], toxic[used])
    return model


def train(docs: DataFrame, labels: DataFrame, sample: dict[int, int] = SAMPLE) -> ToxicityModel | None:
    """Fit on about ``sample`` documents of each class; an id with several labels counts as toxic if any says so."""
    marked = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = F.broadcast(sampled(marked, "toxic", "doc_id", sample))
    rows = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "toxic").toArrow().to_pylist()
    rows.sort(key=lambda r: (r["toxic"], r["doc_id"], r["text"]))
    return fit([r["text"].encode() for r in rows], np.array([r["toxic"] for r in rows]))


def score_texts(docs: DataFrame, model: ToxicityModel | None, keep: list, text: str = "text") -> DataFrame:
    """``keep`` with ``score``, the probability that a text is toxic (0 for null and empty texts, or without a model)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value
        table = WordTable(model.words) if model else None
        return lambda texts: [model.scores(table, texts) if model else np.zeros(len(texts))]

    return map_texts(docs, make, "score double", keep, text)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt from three quarters of the labelled ones.

    Labels of documents whose id hashes to 2 modulo 4 are never read, so that
    their rows measure accuracy.
    """
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = train(docs, labels.where(remainder("doc_id", 4) != 2))
    held_out = F.coalesce(remainder("doc_id", 4) == 2, F.lit(False))
    scored = score_texts(docs, model, ["doc_id", held_out.alias("held_out")])
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
