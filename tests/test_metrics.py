"""Metric views against DuckDB over the same metric series."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from feedkeeper.operators import metrics as M
from feedkeeper.plans import queries as Q
from tests.helpers import assert_same, duck


def test_processing_rate(spark, medium):
    assert_same(Q.processing_rate(spark, medium), duck(medium, M.PROCESSING_RATE_SQL, ["run_metrics"]))


def test_latency_p95(spark, medium):
    assert_same(Q.latency_p95(spark, medium), duck(medium, M.LATENCY_P95_SQL, ["run_metrics"]))


def test_running_counters(spark, medium):
    assert_same(Q.running_counters(spark, medium), duck(medium, M.RUNNING_COUNTERS_SQL, ["run_metrics"]))


def test_duration_histogram(spark, medium):
    assert_same(Q.duration_histogram(spark, medium), duck(medium, M.DURATION_HISTOGRAM_SQL, ["run_metrics"]))


def test_p95_approx_within_rank_bound(spark, medium):
    """The sketch answer is an observed value within one percent (plus one) in rank."""
    m = pq.read_table(os.path.join(medium, "run_metrics.parquet")).to_pandas()
    m = m[m["seconds"].notna()]
    m["date"] = m["ts"].dt.tz_convert("UTC").dt.date
    groups = {k: sorted(g["seconds"].tolist()) for k, g in m.groupby(["date", "dataset", "operation"])}
    got = Q.latency_p95_approx(spark, medium).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r["date"], r["dataset"], r["operation"])]
        n = len(vals)
        assert r["count"] == n
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["p95"]]
        assert ranks and any(abs(k - 0.95 * n) <= 0.01 * n + 1 for k in ranks)
