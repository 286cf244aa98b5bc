"""Quality rules on how much a text repeats itself, from suffix arrays.

All texts of a slice share one suffix array over words. Neighbouring suffixes of
one text with a long common prefix are a maximal repeat; the repeats' spans are
united, and texts are dropped for too large a covered part or too long a repeat.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from feedkeeper.llm.texts import hashed, map_texts, sums, words_of

#: Words of the shortest repeat that counts.
SHORTEST = 8
#: Largest share of words in repeats, and words of the longest repeat, in a kept text.
MOST_COVERED = 0.25
LONGEST = 100
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"


def repeats(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each word, how many words from it on occur a second time in the same text.

    Suffixes are sorted by prefix doubling; only those that still tie are sorted
    again. The ranks of each step then give the common prefix of neighbours.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    stop = np.append(bounds[1:][text], 0)
    order = np.lexsort((words, text))
    new = np.ones(n, bool)
    new[1:] = (words[order[1:]] != words[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
    rank = np.full(n + 1, -1)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, width = [rank.copy()], 1
    while True:
        alone = new & np.append(new[1:], True)
        ties = np.flatnonzero(~alone)
        if not len(ties):
            break
        at = order[ties]
        after = np.minimum(at + width, n)
        following = np.where(at + width < stop[at], rank[after], -1)
        sort = np.lexsort((following, rank[at]))
        at, following = at[sort], following[sort]
        group = rank[at]
        fresh = np.ones(len(at), bool)
        fresh[1:] = (group[1:] != group[:-1]) | (following[1:] != following[:-1])
        order[ties] = at
        new[ties] = fresh
        rank[at] = np.maximum.accumulate(np.where(fresh, ties, 0))
        width *= 2
        levels.append(rank.copy())
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        same = levels[k][np.minimum(a, n)] == levels[k][np.minimum(b, n)]
        same &= (a < n) & (b < n)
        step = same.astype(np.int64) << k
        common, a, b = common + step, a + step, b + step
    longest = np.zeros(n, np.int64)
    longest[order[:-1]] = common
    longest[order[1:]] = np.maximum(longest[order[1:]], common)
    return longest


def covered(longest: np.ndarray, shortest: int) -> np.ndarray:
    """Which words lie in the union of all repeats of at least ``shortest`` words."""
    starts = np.flatnonzero(longest >= shortest)
    change = np.zeros(len(longest) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + longest[starts], -1)
    return np.cumsum(change[:-1]) > 0


def measure(texts: list[bytes | None]) -> list[np.ndarray]:
    """Base measures of each text, then the part in repeats, the longest repeat and the verdicts."""
    words, bounds = words_of(texts)
    longest = repeats(hashed(words), bounds)
    n_words = np.diff(bounds)
    repeated = sums(covered(longest, SHORTEST), bounds)
    most = np.zeros(len(texts), np.int64)
    full = np.flatnonzero(n_words)
    if len(full):
        most[full] = np.maximum.reduceat(longest, bounds[full])
    chars, symbols, lines = (np.zeros(len(texts), np.int64) for _ in range(3))
    for i, text in enumerate(texts):
        if text:
            chars[i] = len(text.decode()) - sum(text.count(c) for c in SPACES)
            symbols[i] = sum(text.count(c) for c in SYMBOLS)
            own = [x for x in text.split(b"\n") if x and not x.isspace()]
            lines[i] = len(own) - len(set(own))
    failed = (n_words < 20) | (100 * repeated > 30 * n_words)
    share = repeated / np.maximum(n_words, 1)
    kept = ~failed & (share <= MOST_COVERED) & (most <= LONGEST)
    return [n_words, chars, symbols, lines, repeated, share, most, failed, kept]


def judge_texts(docs: DataFrame, keep: list, text: str = "text") -> DataFrame:
    """``keep`` with the measures of each text and whether it is kept; a null text counts as empty and is dropped."""
    fields = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "repeat_share double, longest_repeat long, base_failed boolean, kept boolean")
    return map_texts(docs, lambda: measure, fields, keep, text)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return judge_texts(spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id"])
