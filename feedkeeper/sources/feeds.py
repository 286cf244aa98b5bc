"""Feed sources: raw lines of gzip NDJSON files, kept exactly as stored.

Every physical line is one record, blank and broken ones included, so the
counts of processed records match the files.  A feed is a DataFrame with the
columns ``source_path, feed_date, feed_hour, line_no, line``.  It comes either
from a table already holding one row per line, or straight from a landing
root of ``date=/hour=`` folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedkeeper.functions import layout
from feedkeeper.functions.records import materialize, parse_record

FEED_COLUMNS = ["source_path", "feed_date", "feed_hour", "line_no", "line"]


def read_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """A feed stored as a table of lines (Parquet)."""
    return spark.read.parquet(path).select(*FEED_COLUMNS)


def read_landing(spark: SparkSession, root: str, dataset: str, dates: list[str] | None = None) -> DataFrame:
    """Read ``<root>/date=*/hour=*/<dataset>.json.gz`` as one row per physical line.

    ``dates`` limits the listing to those date folders.  The date and hour are
    taken from the path as spelled; partition inference is not used, so
    ``hour=0`` and ``hour=00`` stay distinct files and a stray hour folder is
    kept for the rules to skip.

    Lines are numbered without sorting them: a file split (a whole gzip
    file, or one block of a plain file) is read in order by one task, so a
    monotonically increasing id rises by one per line within it.  The split's
    first id and line count form a small table (one row per split); earlier
    splits of the same file give the offset.
    """
    paths = [f"{root.rstrip('/')}/date={d}" for d in dates] if dates else [root]
    raw = (spark.read.option("recursiveFileLookup", "true")
           .option("pathGlobFilter", f"{dataset}.json.gz")
           .text(paths)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("source_path"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.monotonically_increasing_id().alias("seq")))
    splits = raw.groupBy("source_path", "block_start").agg(F.min("seq").alias("_first"),
                                                           F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("source_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = raw.join(splits.select("source_path", "block_start", "_first", "_off"),
                        ["source_path", "block_start"]).withColumn(
        "line_no", (F.col("_off") + F.col("seq") - F.col("_first") + F.lit(1)).cast("int"))
    date_txt = F.regexp_extract("source_path", r"/date=([^/]*)/", 1)
    hour_txt = F.regexp_extract("source_path", r"/hour=([^/]*)/", 1)
    return numbered.select(F.col("source_path"), date_txt.alias("feed_date"), hour_txt.alias("feed_hour"),
                           "line_no", "line")


def with_layout(feed: DataFrame) -> DataFrame:
    """Add ``dataset, date, hour, hour_len`` (hour NULL for a non-numeric folder)."""
    return feed.withColumns({
        "dataset": layout.dataset_name(F.col("source_path")),
        "date": layout.date_value(F.col("feed_date")),
        "hour": layout.hour_value(F.col("feed_hour")),
        "hour_len": F.length("feed_hour"),
    })


def parsed(feed: DataFrame) -> DataFrame:
    """Add ``rec`` (the record map, NULL unless the line is one JSON object) and ``is_object``."""
    return materialize(feed, {"rec": parse_record(F.col("line"))}).withColumn("is_object", F.col("rec").isNotNull())


def hour_folders(feed: DataFrame) -> DataFrame:
    """Lines of hour folders 0-23 only."""
    return feed.where(F.col("hour").isNotNull())


def prepare(feed: DataFrame, hours_only: bool = True) -> DataFrame:
    """Layout columns plus the parsed record; by default only hour folders 0-23."""
    df = with_layout(feed)
    if hours_only:
        df = hour_folders(df)
    return parsed(df)


def date_filter(start: str | None, end: str | None) -> Column | None:
    """A filter on the raw ``feed_date`` text, which reaches the Parquet scan."""
    cond = None
    if start is not None:
        cond = F.col("feed_date") >= F.lit(start)
    if end is not None:
        c = F.col("feed_date") <= F.lit(end)
        cond = c if cond is None else cond & c
    return cond


def select_dates(feed: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    cond = date_filter(start, end)
    return feed if cond is None else feed.where(cond)


def scan_ndjson(feed: DataFrame) -> DataFrame:
    """Every physical line with ``is_object``: true only for a single JSON object."""
    return parsed(feed).select("source_path", "line_no", "line", "is_object")


def scan_partitions(feed: DataFrame, date: str, hour: int | None = None) -> DataFrame:
    """Lines of one date and one or all hours; ``0`` and ``00`` are both hour 0.

    Each file is read once even when both spellings of an hour exist; folders
    whose hour is not an integer 0-23 are skipped.
    """
    df = with_layout(feed.where(F.col("feed_date") == F.lit(date))).where(F.col("hour").isNotNull())
    if hour is not None:
        df = df.where(F.col("hour") == F.lit(int(hour)))
    return df.select("source_path", "line_no", "date", "hour")


def malformed_records(feeds: list[DataFrame]) -> DataFrame:
    """Lines that are not a single JSON object, from every hour folder of the feeds."""
    out = None
    for feed in feeds:
        df = parsed(with_layout(feed)).where(~F.col("is_object")).select("dataset", "source_path", "line_no", "line")
        out = df if out is None else out.unionByName(df)
    return out


def feed_inventory(feeds: list[DataFrame]) -> DataFrame:
    """Which datasets exist for which dates: hours, files, lines and the day's first file."""
    lines = None
    for feed in feeds:
        df = with_layout(feed).select("dataset", "date", "hour", "hour_len", "source_path")
        lines = df if lines is None else lines.unionByName(df)
    first_key = F.when(F.col("hour").isNotNull(), F.struct("hour", "hour_len", "source_path"))
    return (lines.groupBy("dataset", "date")
            .agg(F.sort_array(F.collect_set("hour")).alias("hours"),
                 F.count_distinct("source_path").cast("int").alias("files"),
                 F.count(F.lit(1)).alias("lines"),
                 F.min(first_key).alias("first")))\
        .select("dataset", "date", "hours", "files", "lines", F.col("first.source_path").alias("first_file"))


def hour_spelling_conflicts(feeds: list[DataFrame]) -> DataFrame:
    """Hours delivered under two or more folder spellings (``0`` and ``00``)."""
    lines = None
    for feed in feeds:
        df = (with_layout(feed).where(F.col("hour").isNotNull())
              .select("dataset", layout.landing_root(F.col("source_path")).alias("root"), "date", "hour",
                      "feed_hour", "source_path"))
        lines = df if lines is None else lines.unionByName(df)
    per_file = lines.groupBy("dataset", "root", "date", "hour", "feed_hour", "source_path").agg(
        F.count(F.lit(1)).alias("n"))
    grouped = per_file.groupBy("dataset", "root", "date", "hour").agg(
        F.array_sort(F.collect_set(F.struct(F.length("feed_hour").alias("len"), F.col("feed_hour").alias("s"))))
        .alias("sp"),
        F.count_distinct("source_path").cast("int").alias("files"),
        F.sum("n").alias("lines"))
    return (grouped.where(F.size("sp") >= 2)
            .select("dataset", "root", "date", "hour", F.transform("sp", lambda x: x["s"]).alias("spellings"),
                    "files", "lines"))


# Reference SQL (DuckDB dialect) over the feed tables registered under their
# names; tests compare the Spark results with these.
_LINES_SQL = """
SELECT regexp_extract(source_path, '([^/\\\\]+)\\.json\\.gz$', 1) AS dataset,
       regexp_extract(source_path, '^(.*?)/date=', 1) AS root,
       CAST(feed_date AS DATE) AS date, feed_hour, source_path,
       CASE WHEN regexp_full_match(feed_hour, '[0-9]+') AND TRY_CAST(feed_hour AS INTEGER) BETWEEN 0 AND 23
            THEN TRY_CAST(feed_hour AS INTEGER) END AS hour
FROM (SELECT * FROM customer_feed UNION ALL SELECT * FROM product_feed
      UNION ALL SELECT * FROM txn_feed UNION ALL SELECT * FROM erasure_feed)
"""

SCAN_PARTITIONS_SQL = """
SELECT source_path, line_no, CAST(feed_date AS DATE) AS date, TRY_CAST(feed_hour AS INTEGER) AS hour
FROM txn_feed
WHERE feed_date = '2026-03-16' AND regexp_full_match(feed_hour, '[0-9]+')
  AND TRY_CAST(feed_hour AS INTEGER) BETWEEN 0 AND 23
"""

FEED_INVENTORY_SQL = f"""
WITH l AS ({_LINES_SQL})
SELECT dataset, date,
       coalesce(list_sort(list_distinct(list(hour) FILTER (WHERE hour IS NOT NULL))), []::INTEGER[]) AS hours,
       count(DISTINCT source_path)::INTEGER AS files, count(*) AS lines,
       first(source_path ORDER BY hour, length(feed_hour), source_path) FILTER (WHERE hour IS NOT NULL)
           AS first_file
FROM l GROUP BY dataset, date
"""

HOUR_SPELLING_CONFLICTS_SQL = f"""
WITH l AS ({_LINES_SQL}),
sp AS (SELECT DISTINCT dataset, root, date, hour, feed_hour FROM l WHERE hour IS NOT NULL),
spell AS (SELECT dataset, root, date, hour, list(feed_hour ORDER BY length(feed_hour), feed_hour) AS spellings,
                 count(*) AS n
          FROM sp GROUP BY ALL),
agg AS (SELECT dataset, root, date, hour, count(DISTINCT source_path)::INTEGER AS files, count(*) AS lines
        FROM l WHERE hour IS NOT NULL GROUP BY ALL)
SELECT dataset, root, date, hour, spellings, files, lines
FROM spell JOIN agg USING (dataset, root, date, hour) WHERE n >= 2
"""
