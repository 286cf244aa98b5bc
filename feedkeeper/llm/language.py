"""Language identification with interpolated Kneser-Ney character models.

Each language has a character model over words; a text gets the language with
the lowest cross-entropy per character. N-grams are kept as sorted arrays of
hashes, with one column of probabilities for each language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.llm.texts import WordTable, map_texts, remainder, sampled, sums, words_of

ORDER = 4
#: Training documents taken for each language (about; chosen by a hash of the id).
SAMPLE = 400
UNKNOWN = "und"
_START, _END = "\x02" * (ORDER - 1), "\x03"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the character n-grams that end at each place, the places to predict, and each word's bounds there."""
    letters = ["".join(filter(str.isalpha, w.decode().lower())) for w in words]
    codes = np.frombuffer("".join(_START + w + _END if w else "" for w in letters).encode("utf-32-le"), np.uint32)
    ends = np.zeros((ORDER + 1, len(codes)), np.uint64)
    for n in range(1, ORDER + 1):
        ends[n] = codes + np.uint64(1)
        ends[n, 1:] += ends[n - 1, :-1] * _STEP
    bounds = np.zeros(len(words) + 1, np.int64)
    np.cumsum([len(w) + 1 if w else 0 for w in letters], out=bounds[1:])
    return ends, np.flatnonzero(codes != 2), bounds


def _rows(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted hash stands in the sorted keys, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModels:
    """Character models of several languages; ``limit`` is the highest cross-entropy accepted."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    weights: list[tuple[np.ndarray, np.ndarray]]
    floor: float
    limit: float = np.inf

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """For each word its number of predicted characters and its negative log-likelihood in each language."""
        ends, places, bounds = _grams(words)
        cost = np.zeros((len(places), len(self.languages) + 1), np.float32)
        cost[:, 0] = 1
        left = np.arange(len(places))
        for n in range(ORDER, 0, -1):
            keys, logs = self.grams[n - 1]
            at, found = _rows(keys, ends[n, places[left]])
            cost[left[found], 1:] -= logs[at[found]]
            left = left[~found]
            keys, logs = self.weights[n - 1]
            at, found = _rows(keys, ends[n - 1, places[left] - 1])
            cost[left[found], 1:] -= logs[at[found]]
        cost[left, 1:] -= self.floor
        return sums(cost, bounds).astype(np.float32)

    def texts(self):
        """A function giving each text's language number (-1: no letters), confidence and cross-entropy."""
        table = WordTable(self.word_scores)

        def run(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
            words, bounds = words_of(texts)
            total = sums(table(words).astype(np.float64), bounds)
            n = np.maximum(total[:, :1], 1)
            entropy = total[:, 1:] / n
            best = entropy.argmin(1)
            low = entropy.min(1)
            share = 1 / np.exp(4 * (low[:, None] - entropy)).sum(1)
            none = total[:, 0] == 0
            return np.where(none, -1, best), np.where(none, 0, share), low, total[:, 0]

        return run

    def rejects(self, entropy: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Texts that fit no language, allowing for the spread of short texts."""
        return (n == 0) | (entropy - 3 / np.sqrt(np.maximum(n, 1)) > self.limit)


def _counts(words: list[bytes], times: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """For each order the n-grams with their contexts, endings and counts.

    The longest n-grams count how often they occur, shorter ones in how many
    different longer ones they end.
    """
    ends, places, bounds = _grams(words)
    weight = np.repeat(times, np.diff(bounds)).astype(np.float64)
    result = []
    for n in range(ORDER, 0, -1):
        keys, first, inverse = np.unique(ends[n, places], return_index=True, return_inverse=True)
        count = np.bincount(inverse, weight)
        places = places[first]
        weight = np.ones(len(places))
        result.append((keys, ends[n - 1, places - 1], ends[n - 1, places], count))
    return result[::-1]


def fit(texts: dict[str, list[bytes]]) -> LanguageModels:
    """Train one model for each language on its texts."""
    counts = {}
    for language, own in texts.items():
        words, times = np.unique(np.array([w for t in own for w in t.split()], object), return_counts=True)
        counts[language] = _counts(list(words), times)
    size = max([1, *(len(c[0][0]) for c in counts.values())])
    floor = -np.log(size + 1)
    grams, weights = [], []
    lower = None
    for n in range(ORDER):
        parts = [c[n] for c in counts.values()]
        keys, first = np.unique(np.concatenate([p[0] for p in parts]), return_index=True)
        context, ending = (np.concatenate([p[i] for p in parts])[first] for i in (1, 2))
        contexts = np.unique(context)
        below = np.full((len(keys), len(parts)), np.exp(floor)) if lower is None else lower[1][_rows(lower[0], ending)[0]]
        chance = np.zeros((len(keys), len(parts)))
        back = np.ones((len(contexts), len(parts)))
        for column, (own, around, _, count) in enumerate(parts):
            if not len(own):
                continue
            once, twice = (count == 1).sum(), (count == 2).sum()
            discount = min(0.95, max(0.1, once / max(1, once + 2 * twice)))
            at = np.searchsorted(contexts, around)
            total = np.bincount(at, count, len(contexts))
            kinds = np.bincount(at, minlength=len(contexts))
            known = total > 0
            back[known, column] = discount * kinds[known] / total[known]
            chance[np.searchsorted(keys, own), column] = np.maximum(count - discount, 0) / total[at]
        chance += back[np.searchsorted(contexts, context)] * below
        lower = (keys, chance)
        grams.append((keys, np.log(chance).astype(np.float32)))
        weights.append((contexts, np.log(back).astype(np.float32)))
    return LanguageModels(list(texts), grams, weights, floor)


def train(docs: DataFrame, sample: int = SAMPLE, lang: str = "lang", text: str = "text", key: str = "doc_id") -> LanguageModels | None:
    """Models of every language that labels documents; None without labelled text.

    Fitting takes about ``sample`` documents of each language. A fifth of them is
    kept out and sets the limit beyond which a text counts as no known language.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(key, lang, text)
    rows = sampled(known, lang, key, sample).select(lang, text).toArrow().to_pylist()
    own: dict[str, list[bytes]] = {}
    for row in sorted(rows, key=lambda r: (r[lang], r[text])):
        if any(map(str.isalpha, row[text])):
            own.setdefault(row[lang], []).append(row[text].encode())
    if not own:
        return None
    models = fit({k: [t for i, t in enumerate(v) if i % 5 or len(v) < 5] for k, v in own.items()})
    _, _, entropy, n = models.texts()([t for v in own.values() for t in v[::5]])
    fits = entropy[n > 0] - 3 / np.sqrt(n[n > 0])
    models.limit = float(fits.max() + 0.5) if len(fits) else np.inf
    return models


def identify(docs: DataFrame, models: LanguageModels | None, keep: list, text: str = "text") -> DataFrame:
    """``keep`` with the language, confidence, cross-entropy and rejection of each text.

    A null text and a text without letters get the language ``und`` and count as
    rejected, as does every text if there are no models.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def make():
        models = shared.value
        run = models.texts() if models else None

        def score(texts):
            if run is None:
                n = len(texts)
                return [UNKNOWN] * n, [0.0] * n, [None] * n, [True] * n
            best, share, entropy, n = run(texts)
            return [models.languages[i] if i >= 0 else UNKNOWN for i in best], share, np.where(n > 0, entropy, np.nan), models.rejects(entropy, n)

        return score

    return map_texts(docs, make, "lang_pred string, score double, entropy double, rejected boolean", keep, text)


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones.

    Documents whose id hashes to 0 modulo 5 are held out of training, so that
    their rows measure accuracy.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(remainder("doc_id", 5) == 0, F.lit(False))
    models = train(docs.where(remainder("doc_id", 5) != 0))
    return identify(docs, models, ["doc_id", held_out.alias("held_out")])
