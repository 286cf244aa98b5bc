"""Find secrets in texts: fixed patterns, and a small convolutional network for the rest.

The patterns' findings always count. The network reads every other token that
looks like a key, with its surroundings, and adds those that resemble the known
findings. It learns from the patterns' findings and from ordinary tokens; other
tokens that look like a key are what it judges, so it learns nothing from them.
"""

from __future__ import annotations

import hashlib
import logging
import re
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.llm.texts import map_texts

log = logging.getLogger(__name__)

KINDS = ("assign", "access", "hex", "net")
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{24,}")
CANDIDATE = re.compile(rb"[A-Za-z0-9+/_=-]{16,}")
DIGIT, LETTER = re.compile(rb"[0-9]"), re.compile(rb"[A-Za-z_]")
WORD = re.compile(rb"[A-Za-z0-9+/_=-]{8,}")
#: Words and short numbers joined by signs, such as a dated path: no key, though long and with digits.
HARMLESS = re.compile(rb"[+/_=-]*(?:(?:[0-9]{1,8}|[A-Z]?[a-z]{1,14}|[A-Z]{2,14})(?:[+/_=-]+|\Z))+")
#: What a text must hold for an assignment, in lower case.
_NAMES = (b"passw", b"secret", b"token", b"api")

BEFORE, INSIDE, AFTER = 24, 40, 8
FILTERS, REACH = 12, 5
#: Documents (about) whose ordinary tokens train the network, and tokens taken of either label.
SAMPLE, TOKENS = 20_000, 1_000
#: Share of held-out findings that the network's threshold must let through.
RECALL = 0.98

Span = tuple[int, int, int]


def pattern_spans(text: bytes) -> list[Span]:
    """(start, kind, end) of what the patterns find, as byte places."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if b"AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def untouched(places: list[tuple[int, int]], spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The places that overlap none of the spans (in order of their starts)."""
    starts, ends = [s for s, _ in spans], list(accumulate((e for _, e in spans), max))

    def touched(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and ends[before - 1] > start

    return [place for place in places if not touched(*place)]


def candidates(text: bytes, spans: list[Span]) -> list[tuple[int, int]]:
    """Long tokens with a letter and a digit that no span touches."""
    tokens = [m.span() for m in CANDIDATE.finditer(text) if DIGIT.search(m[0]) and LETTER.search(m[0])]
    return untouched(tokens, [(s, e) for s, _, e in spans])


def ordinary(text: bytes, spans: list[Span]) -> list[tuple[int, int]]:
    """What a secret is not: every fiftieth word of eight letters or more, and long tokens made of words and short numbers."""
    unknown = candidates(text, spans)
    harmless = [(a, b) for a, b in unknown if HARMLESS.fullmatch(text, a, b)]
    words = [m.span() for m in WORD.finditer(text)][::50]
    return harmless + untouched(words, sorted([(s, e) for s, _, e in spans] + unknown))


def _classes() -> np.ndarray:
    """Character classes: digits, letters a-f and g-z in either case, white space, other bytes, and each sign."""
    table = np.full(256, 7)
    for number, letters in enumerate((b"0123456789", b"abcdef", b"ghijklmnopqrstuvwxyz", b"ABCDEF", b"GHIJKLMNOPQRSTUVWXYZ", b" \t\r\n"), 1):
        table[list(letters)] = number
    for number, sign in enumerate(b"=:\"'+/_-.,&?@#", 8):
        table[sign] = number
    table[0] = 0
    return table


_CLASS = _classes()
_SIZE = int(_CLASS.max()) + 1


def windows(text: bytes, places: list[tuple[int, int]]) -> np.ndarray:
    """Character classes around and at the start of each token."""
    rows = np.zeros((len(places), BEFORE + INSIDE + AFTER), np.uint8)
    for row, (start, end) in zip(rows, places):
        for at, part in ((0, text[max(0, start - BEFORE):start].rjust(BEFORE, b"\0")), (BEFORE, text[start:min(end, start + INSIDE)]), (BEFORE + INSIDE, text[end:end + AFTER])):
            row[at:at + len(part)] = _CLASS[np.frombuffer(part, np.uint8)]
    return rows


@dataclass
class TokenNetwork:
    """One convolution over character classes, the highest answer of each filter, and a logistic output."""

    filters: np.ndarray
    shift: np.ndarray
    output: np.ndarray
    threshold: float = 0.5

    def forward(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities, and for training the pooled answers and where they stand."""
        width = rows.shape[1] - REACH + 1
        answers = sum(self.filters[k][rows[:, k:k + width]] for k in range(REACH)) + self.shift
        at = answers.argmax(1)
        pooled = np.maximum(np.take_along_axis(answers, at[:, None], 1)[:, 0], 0)
        return 1 / (1 + np.exp(-pooled @ self.output[:-1] - self.output[-1])), pooled, at

    def finds(self, rows: np.ndarray) -> np.ndarray:
        return self.forward(rows)[0] >= self.threshold


def fit(rows: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.02) -> TokenNetwork | None:
    """Train on four fifths of the tokens; the rest set the threshold. None unless both labels occur often enough."""
    if min((labels == 1).sum(), (labels == 0).sum()) < 10:
        return None
    random = np.random.default_rng(3)
    order = random.permutation(len(rows))
    rows, labels = rows[order], labels[order].astype(float)
    aside = np.arange(len(rows)) % 5 == 0
    net = TokenNetwork(random.normal(0, 0.2, (REACH, _SIZE, FILTERS)), np.zeros(FILTERS), random.normal(0, 0.3, FILTERS + 1))
    params = [net.filters, net.shift, net.output]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    own, target = rows[~aside], labels[~aside]
    share = np.where(target == 1, 0.5 / max(1, target.sum()), 0.5 / max(1, (1 - target).sum()))
    for step in range(1, rounds + 1):
        chance, pooled, at = net.forward(own)
        error = (chance - target) * share
        back = error[:, None] * net.output[:-1] * (pooled > 0)
        grads = [np.zeros_like(net.filters), back.sum(0), np.append(error @ pooled, error.sum()) + 1e-4 * net.output]
        for k in range(REACH):
            np.add.at(grads[0][k], (np.take_along_axis(own, at + k, 1), np.arange(FILTERS)), back)
        for p, g, m, s in zip(params, grads, means, squares):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    held = net.forward(rows[aside])[0]
    true, false = held[labels[aside] == 1], held[labels[aside] == 0]
    # The threshold lets the required share of findings through, and stays above ordinary tokens where that allows it.
    allowed = np.quantile(true, 1 - RECALL) if len(true) else 0.5
    net.threshold = float(min(allowed, max(0.5, (false.max(initial=0) + allowed) / 2)))
    return net


def train(docs: DataFrame, text: str = "text", key: str = "doc_id") -> TokenNetwork | None:
    """Fit the network on the patterns' findings in all documents and ordinary tokens of about ``SAMPLE``, at most ``TOKENS`` of either.

    None, with a warning in the log, if there are too few of either.
    """

    def make_found():
        def run(texts):
            return [[[bytes(r) for r in windows(t, [(s, e) if k else (ASSIGN.match(t, s).start(2), e) for s, k, e in pattern_spans(t)])] for t in texts]]

        return run

    def make_plain():
        return lambda texts: [[[bytes(r) for r in windows(t, ordinary(t, pattern_spans(t)))] for t in texts]]

    whole = docs.where(F.col(text).isNotNull())
    part = whole.where(F.pmod(F.xxhash64(F.col(key)), F.lit(max(1, docs.count()))) < SAMPLE)
    rows, labels = [], []
    for label, source, make in ((1, whole, make_found), (0, part, make_plain)):
        tokens = map_texts(source, make, "rows array<binary>", [], text)
        one = tokens.select(F.explode("rows").alias("row")).groupBy("row").count().orderBy(F.xxhash64("row"), "row").limit(TOKENS)
        got = [np.frombuffer(r["row"], np.uint8) for r in one.select("row").toArrow().to_pylist()]
        rows += got
        labels += [label] * len(got)
    net = fit(np.array(rows), np.array(labels)) if rows else None
    if net is None:
        log.warning("Only the patterns look for secrets: %d findings and %d ordinary tokens are too few to train the network.", sum(labels), len(labels) - sum(labels))
    return net


def find_spans(text: bytes, net: TokenNetwork | None) -> list[Span]:
    """All spans of a text by start and kind, as byte places."""
    spans = pattern_spans(text)
    if net:
        places = candidates(text, spans)
        if places:
            spans = sorted(spans + [(s, 3, e) for (s, e), hit in zip(places, net.finds(windows(text, places))) if hit])
    return spans


def in_letters(text: bytes, spans: list[Span]) -> list[Span]:
    """The same spans counted in code points."""
    if text.isascii() or not spans:
        return spans
    ends = sorted({p for s, _, e in spans for p in (s, e)})
    place, at, before = {}, 0, 0
    for end in ends:
        at += len(text[before:end].decode())
        place[end], before = at, end
    return [(place[s], k, place[e]) for s, k, e in spans]


def scan(docs: DataFrame, net: TokenNetwork | None, keep: list, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``keep`` with each text's secrets, and the text with ``mask`` in their place.

    ``found`` lists kind, start and end (code points, end exclusive) by start.
    A null text has no secrets and stays null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def make():
        net = shared.value

        def run(texts):
            found, clean = [], []
            for t in texts:
                spans = find_spans(t, net) if t else []
                found.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in in_letters(t, spans)] if spans else [])
                if spans:
                    parts, at = [], 0
                    for s, _, e in spans:
                        if s >= at:
                            parts += [t[at:s], mask.encode()]
                        at = max(at, e)
                    t = b"".join([*parts, t[at:]])
                clean.append(None if t is None else t.decode())
            return found, clean

        return run

    return map_texts(docs, make, "found array<struct<kind:string,start:int,end:int>>, clean string", keep, text)


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = scan(docs, train(docs), ["doc_id"])
    fixed = F.filter("found", lambda s: s["kind"] != "net")
    return found.select("doc_id", *map(_count, KINDS), F.sha2(_joined(fixed), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))
