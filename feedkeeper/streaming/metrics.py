"""Processing rate computed continuously over the metric series.

The metric rows are read as a stream; a six-hour lateness allowance on ``ts``
bounds the state.  Each five-minute window is appended to the sink once the
watermark passes its end, and those still open when the input ends are closed
by moving the watermark on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.operators import metrics as M
from feedkeeper.sinks.files import file_system
from feedkeeper.streaming.ingest import start_available

METRIC_SCHEMA = ("ts timestamp, job string, dataset string, operation string, status string, "
                 "records bigint, seconds double")
LATENESS = "6 hours"
#: Later than any metric; its own window stays open.
END = "9999-01-01 00:00:00"


def rate_stream(metrics: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Windowed records and rate of a metric stream, emitted once per window."""
    return (metrics.withWatermark("ts", lateness)
            .groupBy(F.window("ts", M.WINDOW).alias("w"), "dataset", "status")
            .agg(F.sum("records").cast("bigint").alias("records"))
            .select(F.col("w.start").alias("window_start"), "dataset", "status", "records",
                    (F.col("records") / F.lit(float(M.WINDOW_SECONDS))).alias("rate")))


def run_rates(rates: DataFrame, windows: str, checkpoint: str) -> None:
    """Run the rate stream over all input available now.

    Its open windows are few, so their state has one part per core at most: each part costs every
    batch a task and a file, however little it holds.
    """
    spark, setting = rates.sparkSession, "spark.sql.shuffle.partitions"
    parts = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(parts), spark.sparkContext.defaultParallelism)))
    try:
        query = start_available(rates, windows, checkpoint)
    finally:
        spark.conf.set(setting, parts)
    query.awaitTermination()


def run_rate_stream(spark: SparkSession, source: str, work: str, files_per_batch: int | None = 1) -> DataFrame:
    """Run the windowed rate over ``source`` (a metric file or a folder of them) to its end and return every window.

    When all files are read, one row from the far future moves the watermark
    past every open window, so the stream itself closes each of them, once.  A
    run that stopped goes on with the same ``work`` folder.

    Spark reads files by their modification time.  Where that is not the order of
    their metrics, as in a table written by parallel tasks, let one batch take all files
    (``files_per_batch=None``): rows are late only against earlier batches.
    """
    def metric_files(folder: str, name: str = "*") -> DataFrame:
        reader = spark.readStream.schema(METRIC_SCHEMA).option("pathGlobFilter", name)
        return (reader.option("maxFilesPerTrigger", str(files_per_batch)) if files_per_batch else reader).parquet(folder)

    end, windows = f"{work}/end", f"{work}/windows"
    files, path = file_system(spark, source)
    metrics = metric_files(*source.rsplit("/", 1)) if files.getFileStatus(path).isFile() else metric_files(source)
    spark.createDataFrame([], METRIC_SCHEMA).write.mode("ignore").parquet(end)
    rates = rate_stream(metrics.unionByName(metric_files(end)))
    run_rates(rates, windows, f"{work}/checkpoint")
    last = spark.range(1).select(*[F.lit(END if f.name == "ts" else None).cast(f.dataType).alias(f.name) for f in metrics.schema])
    last.write.mode("append").parquet(end)
    run_rates(rates, windows, f"{work}/checkpoint")
    return spark.read.parquet(windows)
