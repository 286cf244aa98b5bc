"""Monitoring views over the processing-time metric series.

Batch and stream runs push one row per operation: ``ts, job, dataset,
operation, status, records, seconds``.  Every push counts, exact repeats
included, and late rows are counted at their own ``ts``.  The views are the
dashboard's counters, rates, latency percentiles and duration histograms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = "5 minutes"
WINDOW_SECONDS = 300

# Default upper bounds (seconds) of the duration histogram buckets, the usual
# client-library defaults, followed by +Infinity.
DURATION_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0,
                   float("inf")]


def window_start(ts: Column) -> Column:
    """Start of the five-minute window holding ``ts``; windows are aligned to the hour."""
    return F.window(ts, WINDOW).start


def prefix_totals(df: DataFrame, keys: list[str], order: str, value: str, block: Column) -> DataFrame:
    """Running total of ``value`` per ``keys`` over ascending ``order``, ties sharing one total.

    A global running sum would sort each key's whole series in one task.
    Instead rows are cut into blocks (``block`` must ascend with ``order``):
    each block is summed (a small table of keys x blocks), earlier blocks give
    an offset, and the running sum inside a block is a window over that block
    only.  Returns ``keys, order, total``, one row per distinct (keys, order).
    """
    per_point = df.groupBy(*keys, order).agg(F.sum(value).alias("_v")).withColumn("_blk", block)
    per_block = per_point.groupBy(*keys, "_blk").agg(F.sum("_v").alias("_bv"))
    offsets = per_block.withColumn(
        "_off", F.coalesce(F.sum("_bv").over(Window.partitionBy(*keys).orderBy("_blk")
                                              .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    inner = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (per_point.withColumn("_in", F.sum("_v").over(inner))
            .join(offsets.select(*keys, "_blk", "_off"), [*keys, "_blk"])
            .select(*keys, order, (F.col("_off") + F.col("_in")).alias("total")))


def running_counters(metrics: DataFrame) -> DataFrame:
    """Cumulative records per (dataset, status) at each distinct ``ts``."""
    out = prefix_totals(metrics, ["dataset", "status"], "ts", "records", F.date_trunc("hour", F.col("ts")))
    return out.select("dataset", "status", "ts", F.col("total").cast("bigint").alias("records_total"))


def processing_rate(metrics: DataFrame) -> DataFrame:
    """Records and records per second per five-minute window, dataset and status."""
    return (metrics.groupBy(window_start(F.col("ts")).alias("window_start"), "dataset", "status")
            .agg(F.sum("records").cast("bigint").alias("records"))
            .withColumn("rate", F.col("records") / F.lit(float(WINDOW_SECONDS))))


def latency_p95(metrics: DataFrame) -> DataFrame:
    """Exact, interpolated 95th percentile of seconds per five-minute window, dataset and operation."""
    return (metrics.where(F.col("seconds").isNotNull())
            .groupBy(window_start(F.col("ts")).alias("window_start"), "dataset", "operation")
            .agg(F.percentile("seconds", 0.95).alias("p95"), F.count(F.lit(1)).alias("count")))


def latency_p95_approx(metrics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Daily 95th percentile per dataset and operation from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per group and merges partial
    summaries, so a group of any size costs the same memory; the rank error is
    at most n / accuracy.
    """
    return (metrics.where(F.col("seconds").isNotNull())
            .groupBy(F.to_date("ts").alias("date"), "dataset", "operation")
            .agg(F.percentile_approx("seconds", 0.95, accuracy).alias("p95"), F.count(F.lit(1)).alias("count")))


def duration_histogram(metrics: DataFrame, bounds: list[float] | None = None) -> DataFrame:
    """Cumulative bucket counts, total seconds and count per dataset and operation.

    One pass: every bucket is a conditional count of the same aggregate, so
    the shuffle carries one partial row per group and task.
    """
    bounds = bounds or DURATION_BOUNDS
    s = F.col("seconds")
    aggs = [F.count_if(s <= F.lit(b)).alias(f"_b{i}") for i, b in enumerate(bounds)]
    grouped = (metrics.where(s.isNotNull()).groupBy("dataset", "operation")
               .agg(F.sum(s).alias("sum_seconds"), F.count(F.lit(1)).alias("count"), *aggs))
    buckets = F.array(*[F.struct(F.lit(b).cast("double").alias("le"), F.col(f"_b{i}").alias("bucket_count"))
                        for i, b in enumerate(bounds)])
    return (grouped.select("dataset", "operation", "sum_seconds", "count", F.inline(buckets))
            .select("dataset", "operation", "le", F.col("bucket_count").cast("bigint").alias("bucket_count"),
                    "sum_seconds", "count"))


# Reference SQL (DuckDB dialect) for the metric views, over a table named
# ``run_metrics``; tests compare the Spark results with these.
PROCESSING_RATE_SQL = """
SELECT to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start, dataset, status,
       sum(records)::BIGINT AS records, sum(records) / 300.0 AS rate
FROM run_metrics GROUP BY ALL
"""

LATENCY_P95_SQL = """
SELECT to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start, dataset, operation,
       quantile_cont(seconds, 0.95) AS p95, count(*) AS count
FROM run_metrics WHERE seconds IS NOT NULL GROUP BY ALL
"""

RUNNING_COUNTERS_SQL = """
SELECT dataset, status, ts,
       (sum(r) OVER (PARTITION BY dataset, status ORDER BY ts))::BIGINT AS records_total
FROM (SELECT dataset, status, ts, sum(records) AS r FROM run_metrics GROUP BY ALL)
"""

DURATION_HISTOGRAM_SQL = """
WITH b(le) AS (VALUES (0.005), (0.01), (0.025), (0.05), (0.075), (0.1), (0.25), (0.5), (0.75), (1.0),
                      (2.5), (5.0), (7.5), (10.0), ('Infinity'::DOUBLE))
SELECT m.dataset, m.operation, b.le::DOUBLE AS le,
       count(*) FILTER (WHERE m.seconds <= b.le) AS bucket_count,
       any_value(g.sum_seconds) AS sum_seconds, any_value(g.count) AS count
FROM run_metrics m CROSS JOIN b
JOIN (SELECT dataset, operation, sum(seconds) AS sum_seconds, count(*) AS count
      FROM run_metrics WHERE seconds IS NOT NULL GROUP BY ALL) g USING (dataset, operation)
WHERE m.seconds IS NOT NULL
GROUP BY ALL
"""
