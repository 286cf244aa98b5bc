"""Rendezvous hashing against a plain Python version, and what growth moves."""

from __future__ import annotations

import collections
import math
import struct

import xxhash
from pyspark.sql import functions as F

from feedkeeper.llm import sharding

SCHEMA = "doc_id long, text string, shard_name string"


def plain_winner(key, weights):
    first = xxhash.xxh64_intdigest(("" if key is None else str(key)).encode(), 42)
    lots = []
    for i, weight in enumerate(weights):
        spread = ((xxhash.xxh64_intdigest(struct.pack("<i", i), first) >> 11) + 0.5) * 2.0 ** -53
        lots.append((-math.log(spread) / weight, i) if weight else (math.inf, i))
    return min(lots)[1]


def test_shards_equal_a_plain_version(spark):
    weights = [1, 2, 0, 0.5]
    rows = spark.createDataFrame([(i if i else None, "t", "x") for i in range(500)], SCHEMA).repartition(5)
    got = sharding.assign(rows, "doc_id", weights).collect()
    assert len(got) == 500
    for r in got:
        assert r["shard"] == plain_winner(r["doc_id"], weights)
        assert r["grown_shard"] == plain_winner(r["doc_id"], [*weights, 3.5 / 4])


def test_slots_have_no_gaps_and_a_new_shard_only_takes(spark):
    # Half of the rows repeat one key and text.
    rows = spark.range(6000).select(F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("doc_id"), F.lit("x").alias("text"))
    got = sharding.assign(rows.repartition(9), "doc_id").collect()
    slots = collections.defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 16)
    assert len(got) == 6000 and all(sorted(x) == list(range(len(x))) for x in slots.values())
    moved = {r["doc_id"] for r in got if r["grown_shard"] == 16}
    assert 0.03 < len(moved) / 3000 < 0.09


def test_weights_set_the_shares(spark):
    rows = spark.range(20000).select(sharding.winner(F.col("id"), [3, 1]).alias("shard"))
    assert abs(rows.where("shard = 0").count() / 20000 - 0.75) < 0.02


def test_odd_documents_and_empty_tables(spark, data_root, tmp_path):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    got = sharding.shard_documents(spark, f"{data_root}/odd")
    assert got.count() == docs.count()
    assert got.where("size IS NULL OR text_crc32 IS NULL OR shard NOT BETWEEN 0 AND 15").isEmpty()
    assert sharding.assign(docs.limit(0), "doc_id").isEmpty()
    sharding.write_shards(docs, "doc_id", f"{tmp_path}/shards")
    written = spark.read.parquet(f"{tmp_path}/shards")
    assert written.count() == docs.count()
    assert written.where(F.col("shard") != sharding.winner(F.col("doc_id"), sharding.SHARDS)).isEmpty()
