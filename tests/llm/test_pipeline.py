"""The corpus pipeline on small tables: every stage's decisions, odd rows and further columns."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, leaks string, found string, clean string, _row string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


def write(spark, folder, texts, items):
    rows = [(i, t, "en", "s", len(t or ""), *["x"] * 5) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_drop_and_mask_what_they_name(spark, tmp_path):
    item, secret = prose(500, 30), "password: abcdef123456"  # A made-up credential.
    texts = [*(prose(i, 60) for i in range(40)), prose(3, 60), f"{prose(90, 20)} {item}", f"{prose(91, 40)} {secret}", None, "", "123 456"]
    write(spark, tmp_path, texts, [(1, item)])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == [f.split()[0] for f in SCHEMA.split(", ")]
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(kept["language id"]) == set(range(43))
    assert set(kept["near duplicates"]) == set(range(43)) - {40}
    assert set(kept["decontamination"]) == set(range(43)) - {40, 41}
    assert kept["secrets"][42] == f"{prose(91, 40)} [secret]"
    ids = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in ids} == set(kept["secrets"]) and all(r["n_tokens"] for r in ids)


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    write(spark, tmp_path, [], [(1, "an item of some words here")])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
