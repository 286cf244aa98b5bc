"""Named input tables of one folder: raw feeds, stores, messages and metrics.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Feeds are exposed raw and prepared (layout columns plus the parsed record).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.operators import dimensions as D
from feedkeeper.sources import feeds

FEEDS = {"customers": "customer_feed", "products": "product_feed", "transactions": "txn_feed",
         "erasure-requests": "erasure_feed"}


class Tables:
    """Lazy access to the tables of a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def feed(self, name: str) -> DataFrame:
        return feeds.read_feed_table(self.spark, f"{self.folder}/{name}.parquet")

    @property
    def customer_feed(self) -> DataFrame:
        return self.feed("customer_feed")

    @property
    def product_feed(self) -> DataFrame:
        return self.feed("product_feed")

    @property
    def txn_feed(self) -> DataFrame:
        return self.feed("txn_feed")

    @property
    def erasure_feed(self) -> DataFrame:
        return self.feed("erasure_feed")

    def all_feeds(self) -> list[DataFrame]:
        return [self.customer_feed, self.product_feed, self.txn_feed, self.erasure_feed]

    @property
    def customer_store(self) -> DataFrame:
        return D.normalize_customer_store(self.read("customer_store"))

    @property
    def product_store(self) -> DataFrame:
        return self.read("product_store").select(*D.PRODUCT_STORE_COLUMNS)

    @property
    def feed_messages(self) -> DataFrame:
        return self.read("feed_messages")

    @property
    def run_metrics(self) -> DataFrame:
        return self.read("run_metrics")

    @cached_property
    def date_span(self) -> tuple[str, str]:
        """First and last feed date of the folder (a metadata-sized aggregate)."""
        row = self.txn_feed.select(F.min("feed_date").alias("a"), F.max("feed_date").alias("b")).first()
        return row["a"], row["b"]

    def prepared(self, name: str, start: str | None = None, end: str | None = None,
                 hour: int | None = None) -> DataFrame:
        """A feed limited to hour folders 0-23 (and optionally dates and an hour), parsed."""
        df = feeds.prepare(feeds.select_dates(self.feed(name), start, end))
        if hour is not None:
            df = df.where(F.col("hour") == F.lit(int(hour)))
        return df
