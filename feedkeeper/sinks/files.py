"""Partitioned file sinks and versioned snapshots.

Clean and quarantine tables are gzip NDJSON partitioned by ``date`` and
``hour``, as are the statistics of their partitions.  Writes use dynamic
partition overwrite, so a rerun replaces exactly the partitions it writes.

Stores (customers, products) are versioned snapshots: each write goes to a
new ``version=NNNNNN`` folder, and a version counts only once Spark's commit
marker ``_SUCCESS`` exists in it, so readers switch to a new snapshot only
when it is complete and never see a half-written one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_system(spark: SparkSession, path: str):
    """The file system of a path, and the path as its object."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_partitioned_json(df: DataFrame, root: str, partition_cols: list[str], compression: str | None = "gzip") -> None:
    """Write rows as NDJSON under ``col=value`` folders, replacing only those partitions.

    Nulls are written as JSON nulls.  Rows are first clustered by the
    partition columns, where adaptive execution splits large partitions, so
    that the number of files follows the amount of data.
    """
    writer = (df.hint("rebalance", *map(F.col, partition_cols)).write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic")
              .option("ignoreNullFields", "false")
              .partitionBy(*partition_cols))
    if compression:
        writer = writer.option("compression", compression)
    writer.json(root)


def left_over(rows: DataFrame, root: str, replaced: DataFrame) -> DataFrame:
    """``date`` and ``hour`` of folders below ``root`` that a write of ``rows`` should replace but has no rows for.

    ``replaced`` names what is replaced, by date and hour or by date alone. Spark overwrites only
    partitions that get rows; a blank line, which readers skip, empties the others.
    """
    spark = rows.sparkSession
    fs, pattern = file_system(spark, f"{root}/date=*/hour=*")
    found = [(s.getPath().getParent().getName()[5:], s.getPath().getName()[5:]) for s in fs.globStatus(pattern) or []]
    old = spark.createDataFrame(found, "date string, hour string").select(F.col("date").cast("date"), F.col("hour").cast("int"))
    if not found:
        return old
    return old.join(replaced, replaced.columns, "left_semi").join(rows.select("date", "hour"), ["date", "hour"], "left_anti")


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


class Snapshots:
    """Versioned Parquet snapshots of a keyed table under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.made: list[str] = []

    def versions(self, committed: bool = True) -> list[int]:
        """Numbers of the complete versions, or of all that were begun."""
        fs, p = file_system(self.spark, self.root)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("version="):
                done = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
                if not committed or fs.exists(done):
                    out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def current_path(self) -> str | None:
        v = self.versions()
        return f"{self.root}/version={v[-1]:06d}" if v else None

    def read(self) -> DataFrame | None:
        path = self.current_path()
        return self.spark.read.parquet(path) if path else None

    def write(self, df: DataFrame, key: str) -> str:
        """Write a new version clustered by ``key``; it becomes current on commit.

        Its number is past every version begun, so that a write which failed
        halfway does not stand in the way of the next."""
        v = self.versions(committed=False)
        nxt = (v[-1] + 1) if v else 1
        path = f"{self.root}/version={nxt:06d}"
        df.repartition(key).sortWithinPartitions(key).write.mode("errorifexists").parquet(path)
        self.made.append(path)
        return path

    def drop_superseded(self) -> None:
        """Delete all versions that this object wrote but the last, so that none keeps what a later one masks."""
        for path in self.made[:-1]:
            fs, p = file_system(self.spark, path)
            fs.delete(p, True)
        self.made = self.made[-1:]
