"""Stream jobs over the replayed message log, against the whole log computed directly."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from feedkeeper.plans import queries as Q
from feedkeeper.streaming.metrics import METRIC_SCHEMA, run_rate_stream
from tests import brute as B
from tests.helpers import assert_same

TOPICS = {"customers", "products", "transactions", "erasure-requests"}


def _messages(folder):
    return [m for m in B.table(folder, "feed_messages") if m["topic"] in TOPICS]


def test_a_rate_stream_run_again_repeats_no_window(spark, small, tmp_path):
    source, work = str(tmp_path / "metrics"), str(tmp_path / "work")
    spark.read.parquet(f"{small}/run_metrics.parquet").orderBy("ts").coalesce(1).write.option("maxRecordsPerFile", 200).parquet(source)
    for _ in range(2):
        windows = run_rate_stream(spark, source, work)
        assert_same(windows, Q.processing_rate(spark, small).toPandas())


def test_state_of_the_rate_stream_has_one_part_per_core_at_most(spark, tmp_path):
    start = dt.datetime(2026, 3, 2)
    rows = [(start + dt.timedelta(minutes=m), "batch", "customers", "validate", "valid", 1, 0.5) for m in range(20)]
    spark.createDataFrame(rows, METRIC_SCHEMA).write.parquet(f"{tmp_path}/metrics")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        got = run_rate_stream(spark, f"{tmp_path}/metrics", f"{tmp_path}/work").collect()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(r["records"] for r in got) == [5] * 4
    assert len(list((tmp_path / "work/checkpoint/state/0").glob("[0-9]*"))) <= spark.sparkContext.defaultParallelism
