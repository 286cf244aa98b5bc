"""Shards of records by weighted rendezvous hashing.

Every shard draws a lot for every record from a hash of the record's key and the
shard's number, and the best lot wins the record. No lot depends on the other
shards, so a further shard takes records only into itself, about its share of
them, and a shard that goes hands its own to the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.session import checkpoint_root

#: Equal shards that documents are dealt to.
SHARDS = [1.0] * 16


def lot(key: Column, shard: int, weight: float) -> Column:
    """A shard's lot for a key (the least wins) with the shard's number.

    The lots are exponentially distributed with the weight as their rate, so a
    shard wins with a chance of its share of all weights.
    """
    spread = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
    return F.struct((-F.log(spread) / F.lit(float(weight))).alias("lot"), F.lit(shard).alias("shard"))


def winner(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that a key belongs to. Shards of weight 0 take nothing; a null key counts as empty text."""
    text = F.coalesce(key.cast("string"), F.lit(""))
    return F.array_min(F.array(*[lot(text, i, w) for i, w in enumerate(weights) if w > 0]))["shard"]


def with_slots(rows: DataFrame) -> DataFrame:
    """Add ``slot``: each row's place in its ``shard``, from 0 without gaps.

    Rows are numbered within each part of the input and moved on by what the earlier
    parts hold, so a shard is never sorted in one task and a key may repeat without end.
    The rows are checkpointed first, which keeps their parts the same for both steps.
    """
    checkpoint_root(rows.sparkSession)
    place = F.monotonically_increasing_id()
    placed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), F.col("shard"), place.alias("place")).checkpoint()
    placed = placed.withColumn("part", F.shiftright("place", 33))
    sizes = placed.groupBy("shard", "part").agg(F.count("*").alias("rows")).alias("s")
    before = F.expr("sum(rows) OVER (PARTITION BY shard ORDER BY part) - rows")
    numbered = placed.withColumn("own", F.expr("row_number() OVER (PARTITION BY shard, part ORDER BY place) - 1"))
    return (numbered.join(sizes.select("shard", "part", before.alias("before")), ["shard", "part"])
            .select("row.*", (F.col("before") + F.col("own")).alias("slot")))


def assign(rows: DataFrame, key: str, weights: Sequence[float] = SHARDS, keep: Sequence[str | Column] = ("*",)) -> DataFrame:
    """``keep`` with each row's ``shard``, its ``slot`` there, and ``grown_shard``: where one more shard
    of average weight would leave it.

    Rows of equal keys share a shard. ``keep`` must not hold columns of these three names.
    """
    more = [*weights, sum(weights) / len(weights)]
    chosen = rows.select(*keep, winner(F.col(key), weights).alias("shard"), winner(F.col(key), more).alias("grown_shard"))
    return with_slots(chosen)


def write_shards(rows: DataFrame, key: str, path: str, weights: Sequence[float] = SHARDS) -> None:
    """Write each shard's rows as Parquet files below ``shard=N``; large shards get several files."""
    chosen = rows.withColumn("shard", winner(F.col(key), weights))
    chosen.hint("rebalance", F.col("shard")).write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, with the size and checksum of its text."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    keep = ["doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), F.lit("key").alias("law")]
    return assign(docs, "doc_id", keep=keep).select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")
