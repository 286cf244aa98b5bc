"""Phrase mining against plain counting."""

from __future__ import annotations

import collections
import random
import re

import numpy as np

from feedkeeper.llm import collocations as C

SCHEMA = "doc_id long, text string, lang string, n long, score long"


def counted(rows, least=10, top=2000):
    """The expected rows, from counts of all runs of words."""
    runs, words = collections.Counter(), collections.Counter()
    for _, text, lang, *_ in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            for size in (1, 2, 3):
                runs.update((lang or "und", *own[i:i + size]) for i in range(len(own) - size + 1))
    phrases = {k: a for k, a in runs.items() if a >= least and len(k) > 2}
    found = collections.defaultdict(list)
    for (lang, *p), a in phrases.items():
        cuts = []
        for k in range(1, len(p)):
            left, right = runs[(lang, *p[:k])], runs[(lang, *p[k:])]
            cuts.append((1000000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        longer = (n for q, n in phrases.items() if q[0] == lang and len(q) > len(p) + 1 and any(list(q[i:i + len(p)]) == p for i in range(1, len(q))))
        if not any(100 * n >= 50 * a for n in longer):
            found[lang].append((-score, -a, " ".join(p).encode(), left, right))
    return {(lang, i + 1, p.decode(), -a, left, right, words[lang], -score)
            for lang, own in found.items() for i, (score, a, p, left, right) in enumerate(sorted(own)[:top])}


def test_phrases_equal_plain_counts(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = ["Ab", "cd", "É", "x y", "e.", "f!\n", "g,h", "\t", "中", "new", "york", "new york city"]
    rows = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 30))), rng.choice(["en", "de", None]), 1, 1) for i in range(300)]
    rows += [(900, None, "en", 1, 1), (901, "", None, 1, 1), (902, "once only", "fr", 1, 1), *rows[:40]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = counted(rows)
    assert {tuple(r) for r in C.mine(docs).collect()} == want and len(want) > 50
    assert {tuple(r) for r in C.mine(docs, top=7).collect()} == {r for r in want if r[1] <= 7}
    # Many hash partitions give the same result as one.
    monkeypatch.setattr(C, "PARTITION_MASS", 500)
    assert {tuple(r) for r in C.mine(docs).collect()} == want
    assert C.mine(docs.limit(0)).isEmpty()


def test_summaries_lose_no_frequent_key():
    rng = np.random.default_rng(1)
    keys = rng.zipf(1.3, 40000).astype(np.uint64)
    summary = C.Summary(len(keys) // 10 + 1)
    small = C.Summary(400)
    for part in np.array_split(keys, 50):
        for s in (summary, small):
            s.add(*C.merged(part, np.ones(len(part), np.int64)))
    true = dict(zip(*np.unique(keys, return_counts=True)))
    assert {k for k, n in true.items() if n >= 10} <= set(summary.frequent(10))
    assert len(small.keys) <= 400 and {k for k, n in true.items() if n >= 100} <= set(small.frequent(100))
