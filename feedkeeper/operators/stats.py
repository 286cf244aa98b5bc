"""Statistics of processed feeds: per partition, per reason and rolled up.

All counts come from one aggregation over the validated lines, so a line is
counted exactly once however its hour folder is spelled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedkeeper.functions.records import materialize
from feedkeeper.operators.costs import reason_of

STATS_COLUMNS = ["dataset", "date", "hour", "processed", "valid", "invalid"]
ERASURE_STATS_COLUMNS = ["date", "hour", "processed", "successful", "failed", "records_anonymized"]
ROLLUP_COLUMNS = ["date", "hour", "datasets_processed", "total_records", "valid_records", "invalid_records",
                  "anonymized_records"]


def partition_stats(validated: list[DataFrame]) -> DataFrame:
    """processed, valid, invalid per (dataset, date, hour) of validated lines."""
    lines = None
    for df in validated:
        part = df.select("dataset", "date", "hour", (F.size("_errors") == 0).alias("_ok"))
        lines = part if lines is None else lines.unionByName(part)
    return (lines.groupBy("dataset", "date", "hour")
            .agg(F.count(F.lit(1)).alias("processed"), F.count_if("_ok").alias("valid"))
            .withColumn("invalid", F.col("processed") - F.col("valid"))
            .select(*STATS_COLUMNS))


def quarantine_reasons(validated: list[DataFrame]) -> DataFrame:
    """Invalid lines per (dataset, date, reason); a line counts once per distinct reason."""
    out = None
    for df in validated:
        # The filter and the reasons share one computed list.
        part = (materialize(df.select("dataset", "date", F.col("_errors").alias("_found")), {"_errors": F.col("_found")})
                .where(F.size("_errors") > 0)
                .select("dataset", "date", F.explode(F.array_distinct(F.transform("_errors", reason_of))).alias("reason")))
        out = part if out is None else out.unionByName(part)
    return out.groupBy("dataset", "date", "reason").agg(F.count(F.lit(1)).alias("records"))


def daily_reasons(validated: DataFrame) -> DataFrame:
    """Lines per (date, reason): valid lines under a NULL reason."""
    reasons = F.when(F.size("_errors") == 0, F.array(F.lit(None).cast("string"))) \
        .otherwise(F.array_distinct(F.transform("_errors", reason_of)))
    return (validated.select("date", F.explode(reasons).alias("reason"))
            .groupBy("date", "reason").agg(F.count(F.lit(1)).alias("records")))


def error_sample(validated: DataFrame, per_file: int = 5) -> DataFrame:
    """The first ``per_file`` messages of each file's invalid lines, in line order.

    ``row_number() <= k`` is planned as a group limit applied before the
    shuffle, so each file contributes at most ``k`` rows per task.
    """
    msgs = validated.where(F.size("_errors") > 0).select(
        "source_path", "line_no", F.posexplode("_errors").alias("pos", "error"))
    w = Window.partitionBy("source_path").orderBy("line_no", "pos")
    return (msgs.withColumn("n", F.row_number().over(w)).where(F.col("n") <= per_file)
            .select("source_path", F.col("n").cast("int").alias("n"), "line_no", "error"))


def stats_rollup(stats: DataFrame, erasure: DataFrame) -> DataFrame:
    """Per (date, hour) and per date (hour NULL) roll-up of both statistics tables.

    Erasure requests add to the total but to neither valid nor invalid.
    """
    feeds = stats.select("date", "hour", "dataset", "processed", "valid", "invalid",
                         F.lit(0).cast("bigint").alias("anonymized"))
    er = erasure.select("date", "hour", F.lit("erasure-requests").alias("dataset"), "processed",
                        F.lit(0).cast("bigint").alias("valid"), F.lit(0).cast("bigint").alias("invalid"),
                        F.col("records_anonymized").cast("bigint").alias("anonymized"))
    both = feeds.unionByName(er)
    return (both.rollup("date", "hour")
            .agg(F.sort_array(F.collect_set("dataset")).alias("datasets_processed"),
                 F.sum("processed").cast("bigint").alias("total_records"),
                 F.sum("valid").cast("bigint").alias("valid_records"),
                 F.sum("invalid").cast("bigint").alias("invalid_records"),
                 F.sum("anonymized").cast("bigint").alias("anonymized_records"))
            .where(F.col("date").isNotNull())
            .select(*ROLLUP_COLUMNS))


def daily_rollup(stats: DataFrame, erasure: DataFrame) -> DataFrame:
    """One roll-up row per date (the day rows of the roll-up, without hour rows)."""
    feeds = stats.select("date", "dataset", "processed", "valid", "invalid",
                         F.lit(0).cast("bigint").alias("anonymized"))
    er = erasure.select("date", F.lit("erasure-requests").alias("dataset"), "processed",
                        F.lit(0).cast("bigint").alias("valid"), F.lit(0).cast("bigint").alias("invalid"),
                        F.col("records_anonymized").cast("bigint").alias("anonymized"))
    return (feeds.unionByName(er).groupBy("date")
            .agg(F.sort_array(F.collect_set("dataset")).alias("datasets_processed"),
                 F.sum("processed").cast("bigint").alias("total_records"),
                 F.sum("valid").cast("bigint").alias("valid_records"),
                 F.sum("invalid").cast("bigint").alias("invalid_records"),
                 F.sum("anonymized").cast("bigint").alias("anonymized_records")))
