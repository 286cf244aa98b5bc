"""Batch jobs: ingest the feeds, write clean and quarantine tables, keep the
stores and write statistics.

Each job reads raw feeds, validates once, persists the validated lines and
derives every output from them: clean rows, quarantined rows with their
``_errors``, the store snapshot and per-partition counts.  ``run_days``
processes a whole range of days in one plan: the customer store at each day
is a set of versions with validity spans and erasure requests are matched to
the version current on their day, so a backfill equals running the days one
after another, without a loop over days.
"""

from __future__ import annotations

import datetime as _dt
import time
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.functions import records as R
from feedkeeper.functions.layout import date_value
from feedkeeper.functions.pseudonym import MASKED_NAME, pseudonymous_email
from feedkeeper.operators import costs as C
from feedkeeper.operators import dimensions as D
from feedkeeper.operators import erasure as E
from feedkeeper.operators import normalize as N
from feedkeeper.operators import stats as S
from feedkeeper.operators import validation as V
from feedkeeper.session import checkpoint_root
from feedkeeper.sinks.files import Snapshots, exists, left_over, write_partitioned_json
from feedkeeper.sources import feeds

QUARANTINE_SCHEMA = "_source_path string, _line_no bigint, _errors array<string>, _raw string"
STATS_SCHEMA = "dataset string, hour int, processed bigint, valid bigint, invalid bigint, processing_time double"
ERASURE_STATS_SCHEMA = ("hour int, processed bigint, successful bigint, failed bigint, records_anonymized bigint, "
                        "processing_time double")


class Outputs:
    """Folder layout of one output root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def clean(self, dataset: str) -> str:
        return f"{self.root}/clean/{dataset}"

    def quarantine(self, dataset: str) -> str:
        return f"{self.root}/quarantine/{dataset}"

    def stats(self, dataset: str) -> str:
        return f"{self.root}/stats/{dataset}"

    def warnings(self, name: str) -> str:
        return f"{self.root}/warnings/{name}"

    @property
    def daily_rollup(self) -> str:
        return f"{self.root}/stats/daily"

    @cached_property
    def customers(self) -> Snapshots:
        return Snapshots(self.spark, f"{self.root}/stores/customers")

    @cached_property
    def products(self) -> Snapshots:
        return Snapshots(self.spark, f"{self.root}/stores/products")


def _hour_folder() -> Column:
    return F.lpad(F.col("hour").cast("string"), 2, "0")


def _json_value(rec: Column, extra: dict[str, Column]) -> Column:
    """The record as a JSON object with extra keys set (replacing same-named ones)."""
    kept = F.map_filter(rec, lambda k, v: ~k.isin(*extra.keys()))
    added = F.create_map(*[x for k, c in extra.items() for x in (F.lit(k), c.cast("variant"))])
    return F.to_json(F.map_concat(kept, added))


def quarantine_value() -> Column:
    """Quarantined line: the record's fields (or the raw text) plus errors and lineage."""
    meta = {"_source_path": F.col("source_path"), "_line_no": F.col("line_no"), "_errors": F.col("_errors")}
    raw = F.to_json(F.struct(F.col("source_path").alias("_source_path"), F.col("line_no").alias("_line_no"),
                             F.col("_errors"), F.col("line").alias("_raw")))
    return F.when(F.col("rec").isNull(), raw).otherwise(_json_value(F.col("rec"), meta))


def write_lines(df: DataFrame, value: Column, root: str, replaced: DataFrame, hour_name: Column | None = None, compression: str = "gzip") -> None:
    """Write one JSON text per row under ``date=/hour=``, replacing the partitions that ``replaced`` names.

    Rows are clustered by partition, and adaptive execution splits large ones, so
    the number of files follows the amount of data.
    """
    hour = (_hour_folder() if hour_name is None else hour_name).alias("hour")
    emptied = left_over(df, root, replaced).select("date", hour, F.lit(None).cast("string").alias("value"))
    out = df.select("date", hour, value.alias("value")).union(emptied)
    (out.hint("rebalance", F.col("date"), F.col("hour")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", compression).partitionBy("date", "hour").text(root))


def write_stats(out: Outputs, dataset: str, stats: DataFrame, seconds: float | None, hour: int | None = None) -> None:
    """Write statistics by date and hour.

    A run of whole days replaces all hours of its dates, also those that are gone; a run of one hour leaves the others alone.
    """
    timed = stats.withColumn("processing_time", F.lit(seconds).cast("double"))
    value = F.to_json(F.struct(*[c for c in timed.columns if c not in ("date", "hour")]), {"ignoreNullFields": "false"})
    write_lines(timed, value, out.stats(dataset), stats.select("date", *([] if hour is None else ["hour"])).distinct(), F.col("hour"), "none")


def write_feed_outputs(out: Outputs, dataset: str, validated: DataFrame, clean_value: Column,
                       quarantined: Column | None = None, hour: int | None = None) -> DataFrame:
    """Write clean and quarantine partitions and the per-partition statistics.

    Returns the statistics (dataset, date, hour, processed, valid, invalid).
    """
    return _write_texts(out, dataset, _texts(validated, clean_value, quarantine_value() if quarantined is None else quarantined), hour)


def _texts(validated: DataFrame, clean_value: Column, quarantined: Column, *columns: str) -> DataFrame:
    """Validated lines as the text to write, which takes far less room to hold than their parsed records."""
    value = F.when(F.size("_errors") == 0, clean_value).otherwise(quarantined)
    return validated.select("dataset", "date", "hour", "_errors", *columns, value.alias("value")).persist(StorageLevel.MEMORY_AND_DISK)


def _write_texts(out: Outputs, dataset: str, texts: DataFrame, hour: int | None) -> DataFrame:
    t0 = time.time()
    stats = S.partition_stats([texts]).persist()
    processed = stats.select("date", "hour")
    write_lines(texts.where(F.size("_errors") == 0), F.col("value"), out.clean(dataset), processed)
    write_lines(texts.where(F.size("_errors") > 0), F.col("value"), out.quarantine(dataset), processed)
    write_stats(out, dataset, stats, time.time() - t0, hour)
    texts.unpersist()
    return stats


def read_clean(spark: SparkSession, out: Outputs, dataset: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, date date, hour int").json(out.clean(dataset))


def read_quarantine(spark: SparkSession, out: Outputs, dataset: str) -> DataFrame:
    """Quarantined rows of every partition, as its latest run left them."""
    return spark.read.schema(f"{QUARANTINE_SCHEMA}, date date, hour int").json(out.quarantine(dataset))


# ----------------------------------------------------------------- single-feed jobs

def process_customers(spark: SparkSession, feed: DataFrame, store: DataFrame, out: Outputs,
                      start: str | None = None, end: str | None = None, hour: int | None = None,
                      clock: Column | None = None) -> DataFrame:
    """Validate, split, write and upsert customers; returns per-partition counts."""
    df = _prepared(feed, start, end, hour)
    validated = V.validate_customers(df)
    stats = write_feed_outputs(out, "customers", validated, F.to_json(F.col("rec")), hour=hour)
    out.customers.write(D.upsert_customers(store, df, clock), "id")
    return stats.select("date", "hour", "processed", "valid", "invalid")


def process_products(spark: SparkSession, feed: DataFrame, store: DataFrame, out: Outputs,
                     start: str | None = None, end: str | None = None, hour: int | None = None,
                     clock: Column | None = None) -> DataFrame:
    """Validate, split, write products and publish the upserted product snapshot."""
    df = _prepared(feed, start, end, hour)
    validated = V.validate_products(df)
    stats = write_feed_outputs(out, "products", validated, F.to_json(F.col("rec")), hour=hour)
    out.products.write(D.product_snapshot(store, df, clock), "sku")
    return stats.select("date", "hour", "processed", "valid", "invalid")


def normalized_lines(lines: DataFrame) -> DataFrame:
    """Normalised transactions; only those that cannot be normalised, which are written as they came, keep their record or text."""
    df = N.normalize(lines)
    return df.withColumns({"rec": F.when(~F.col("normalized"), F.col("rec")), "line": F.when(~F.col("is_object"), F.col("line"))})


def transaction_clean_value() -> Column:
    return F.to_json(F.struct(*[F.col(c) for c in N.CANONICAL], F.col("item_count"),
                              F.col("source_path").alias("_source_file")))


def transaction_quarantine_value() -> Column:
    """The normalised row, or the raw record when it cannot be normalised, with errors."""
    norm = F.to_json(F.struct(*[F.col(c) for c in N.CANONICAL], F.col("source_path").alias("_source_path"),
                              F.col("line_no").alias("_line_no"), F.col("_errors")))
    return F.when(F.col("normalized"), norm).otherwise(quarantine_value())


def write_warnings(out: Outputs, validated: DataFrame, customer_store: DataFrame, customers: DataFrame) -> None:
    """Write the complete transaction lines whose product or customer is unknown."""
    lines = validated.where(F.col("sku_found").isNotNull())
    processed = validated.select("date", "hour").distinct()
    place = ["source_path", "line_no", "transaction_id"]
    for name, rows, key in (("unknown_skus", lines.where(~F.col("sku_found")), "sku"),
                            ("unknown_customers", C.unknown_customers(lines, customer_store, customers), "customer_id")):
        write_lines(rows, F.to_json(F.struct(*place, key)), out.warnings(name), processed, F.col("hour"), "none")


def write_transactions(out: Outputs, validated: DataFrame, customer_store: DataFrame, customers: DataFrame, hour: int | None = None) -> DataFrame:
    """Write warnings, clean and quarantine partitions and statistics of transactions; returns the statistics."""
    texts = _texts(validated, transaction_clean_value(), transaction_quarantine_value(),
                   "source_path", "line_no", "transaction_id", "customer_id", "sku", "sku_found")
    write_warnings(out, texts, customer_store, customers)
    return _write_texts(out, "transactions", texts, hour)


def process_transactions(spark: SparkSession, feed: DataFrame, products: DataFrame, product_store: DataFrame,
                         customer_store: DataFrame, customers: DataFrame, out: Outputs, start: str | None = None,
                         end: str | None = None, hour: int | None = None) -> DataFrame:
    """Normalise, validate and cost-check transactions; write outputs and warnings.

    Lines are priced by their whole day's product dimension (all hours of
    that day), falling back to the snapshot for days without products.
    """
    txns = normalized_lines(_prepared(feed, start, end, hour))
    prods = feeds.prepare(feeds.select_dates(products, None, end))
    dim = D.daily_product_dim(feeds.prepare(feeds.select_dates(products, start, end)))
    dates = feeds.select_dates(feed, start, end).select(date_value(F.col("feed_date")).alias("date")).distinct()
    validated = C.transaction_errors(txns, C.priced_days(dates, dim, product_store, prods))
    stats = write_transactions(out, validated, customer_store, feeds.prepare(feeds.select_dates(customers, None, end)), hour)
    return stats.select("date", "hour", "processed", "valid", "invalid")


def apply_erasure(spark: SparkSession, feed: DataFrame, store: DataFrame, out: Outputs,
                  start: str | None = None, end: str | None = None, clock: Column | None = None) -> DataFrame:
    """Apply requests one at a time (in arrival order) to the store; write the masked
    snapshot and erasure statistics under each request's date and hour."""
    t0 = time.time()
    reqs_v = V.validate_erasure_requests(_prepared(feed, start, end, None))
    reqs = E.request_rows(reqs_v, F.lit(E.FAR_FUTURE)).persist()
    versions = E.store_versions(store)
    pairs = E.counted_pairs(versions, reqs).persist()
    masked = E.final_store(versions, pairs, clock=clock)
    out.customers.write(masked, "id")
    out.customers.drop_superseded()
    stats = erasure_stats_of(E.outcomes(reqs, pairs)).persist()
    write_stats(out, "erasure-requests", stats, time.time() - t0)
    return stats


def mask_outputs(spark: SparkSession, out: Outputs, masked: DataFrame) -> None:
    """Mask the customers with the ids of ``masked`` in the clean and quarantined customer records.

    Only date and hour partitions that hold such a record are written anew. Their rows
    are checkpointed first, as a table cannot be read while it is overwritten.
    """
    ids = masked.select("id").distinct().withColumn("_hit", F.lit(True))
    rec = F.col("rec")
    hidden = {"first_name": F.lit(MASKED_NAME), "last_name": F.lit(MASKED_NAME), "email": pseudonymous_email(F.col("id"))}
    for root in (out.clean("customers"), out.quarantine("customers")):
        if not exists(spark, root):
            continue
        lines = spark.read.schema("value string, date date, hour int").text(root).where("value != ''")
        rows = R.materialize(lines, {"rec": R.parse_record(F.col("value"))}).withColumn("id", R.text(R.field(rec, "id"))).join(ids, "id", "left")
        affected = rows.where("_hit").select("date", "hour").distinct()
        changed = rows.join(affected, ["date", "hour"], "left_semi").select(
            "date", "hour", F.when(F.col("_hit"), _json_value(rec, hidden)).otherwise(F.col("value")).alias("value"))
        checkpoint_root(spark)
        changed = changed.checkpoint()
        write_lines(changed, F.col("value"), root, changed.select("date", "hour").distinct())


def erasure_stats_of(outcomes: DataFrame) -> DataFrame:
    return (outcomes.groupBy("date", "hour")
            .agg(F.count(F.lit(1)).alias("processed"),
                 F.count_if(~F.col("failed")).alias("successful"),
                 F.count_if(F.col("failed")).alias("failed"),
                 F.sum("records_anonymized").cast("bigint").alias("records_anonymized"))
            .select(*S.ERASURE_STATS_COLUMNS))


def _prepared(feed: DataFrame, start, end, hour) -> DataFrame:
    df = feeds.prepare(feeds.select_dates(feed, start, end))
    if hour is not None:
        df = df.where(F.col("hour") == F.lit(int(hour)))
    return df


def _day_before(d: str) -> str:
    return (_dt.date.fromisoformat(d) - _dt.timedelta(days=1)).isoformat()


# ----------------------------------------------------------------- day ranges

class History:
    """The customer store over a range of daily runs, as one plan.

    ``customers`` are the upserted records (prepared), ``requests`` the
    validated erasure requests applied on their effective day.
    """

    def __init__(self, store: DataFrame, customers: DataFrame, requests: DataFrame,
                 effective: Column | None = None, clock: Column | None = None):
        # Versions and pairs feed several joins each (by id, by email, by
        # pseudonym, the final store, the outcomes); they are written once to
        # the shared checkpoint folder so the feed is not re-read per use.
        checkpoint_root(store.sparkSession)
        self.versions = E.day_versions(store, customers, clock).checkpoint()
        self.requests = E.request_rows(requests, effective)
        self.pairs = E.counted_pairs(self.versions, self.requests).checkpoint()
        self.clock = clock

    def outcomes(self) -> DataFrame:
        return E.outcomes(self.requests, self.pairs)

    def erasure_stats(self) -> DataFrame:
        return erasure_stats_of(self.outcomes())

    def final_store(self, as_of: str | None = None) -> DataFrame:
        return E.final_store(self.versions, self.pairs, F.lit(as_of).cast("date") if as_of else None, self.clock)


def write_audit_log(history: History, path: str) -> None:
    """Write which request masked which customer, by run date, replacing the entries of the dates that have any."""
    (E.audit_entries(history.versions, history.pairs).hint("rebalance", F.col("run_date")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path))


def history_for(inputs, start: str, end: str, hour: int | None = None, clock: Column | None = None) -> History:
    """Customer history of daily runs from ``start`` to ``end`` (requests of
    ``start - 1`` to ``end - 1``, all hours, applied the next day)."""
    customers = _prepared(inputs.customer_feed, start, end, hour)
    requests = V.validate_erasure_requests(_prepared(inputs.erasure_feed, _day_before(start), _day_before(end), None))
    return History(inputs.customer_store, customers, requests, clock=clock)


def feed_stats(inputs, start: str, end: str, hour: int | None = None) -> list[DataFrame]:
    """Validated customer, product and transaction lines of a day range."""
    cust = V.validate_customers(_prepared(inputs.customer_feed, start, end, hour))
    prod = V.validate_products(_prepared(inputs.product_feed, start, end, hour))
    txns = normalized_lines(_prepared(inputs.txn_feed, start, end, hour))
    products_upto = feeds.prepare(feeds.select_dates(inputs.product_feed, None, end))
    dim = D.daily_product_dim(feeds.prepare(feeds.select_dates(inputs.product_feed, start, end)))
    dates = feeds.select_dates(inputs.txn_feed, start, end).select(date_value(F.col("feed_date")).alias("date")).distinct()
    tx = C.transaction_errors(txns, C.priced_days(dates, dim, inputs.product_store, products_upto))
    return [cust, prod, tx]


def run_days(spark: SparkSession, inputs, out: Outputs | None, start: str, end: str, hour: int | None = None,
             clock: Column | None = None) -> DataFrame:
    """Run the daily job for every date from ``start`` to ``end`` in one plan.

    Requests dated D are applied on D + 1 after that day's customers, also on
    days without input; requests dated ``end`` are left for the next run.
    With ``out`` the clean, quarantine, warning and statistics tables of every
    date and the final stores are written; the daily roll-up is returned.
    """
    cust, prod, tx = feed_stats(inputs, start, end, hour)
    hist = history_for(inputs, start, end, hour, clock)
    if out is None:
        stats = S.partition_stats([cust, prod, tx])
        er = hist.erasure_stats()
        return S.daily_rollup(stats, er)
    s_c = write_feed_outputs(out, "customers", cust, F.to_json(F.col("rec")), hour=hour)
    s_p = write_feed_outputs(out, "products", prod, F.to_json(F.col("rec")), hour=hour)
    s_t = write_transactions(out, tx, inputs.customer_store, feeds.prepare(feeds.select_dates(inputs.customer_feed, None, end)), hour)
    er = hist.erasure_stats().persist()
    write_stats(out, "erasure-requests", er, None)
    out.customers.write(hist.final_store(), "id")
    products_upto = feeds.prepare(feeds.select_dates(inputs.product_feed, None, end))
    out.products.write(D.product_snapshot(inputs.product_store, products_upto, clock), "sku")
    rollup = S.daily_rollup(s_c.unionByName(s_p).unionByName(s_t), er)
    write_partitioned_json(rollup, out.daily_rollup, ["date"], compression=None)
    return spark.read.schema("datasets_processed array<string>, total_records bigint, valid_records bigint, "
                             "invalid_records bigint, anonymized_records bigint, date date").json(out.daily_rollup) \
        .select("date", "datasets_processed", "total_records", "valid_records", "invalid_records",
                "anonymized_records")


def run_hour(spark: SparkSession, inputs, out: Outputs, start: str, run_date: str, hour: int, clock: Column | None = None) -> DataFrame:
    """Run one hour of ``run_date`` after the daily runs from ``start`` to the day before.

    The stores written hold the earlier days' records too, and the customer
    store has all requests of the day before applied. Returns the hour's roll-up.
    """
    prev = _day_before(run_date)
    hist = hour_history(inputs, start, run_date, hour, clock)
    write_feed_outputs(out, "customers", V.validate_customers(_prepared(inputs.customer_feed, run_date, run_date, hour)), F.to_json(F.col("rec")), hour=hour)
    out.customers.write(hist.final_store(), "id")
    write_feed_outputs(out, "products", V.validate_products(_prepared(inputs.product_feed, run_date, run_date, hour)), F.to_json(F.col("rec")), hour=hour)
    products = _prepared(inputs.product_feed, None, prev, None).unionByName(_prepared(inputs.product_feed, run_date, run_date, hour))
    out.products.write(D.product_snapshot(inputs.product_store, products, clock), "sku")
    process_transactions(spark, inputs.txn_feed, inputs.product_feed, inputs.product_store, inputs.customer_store, inputs.customer_feed, out,
                         run_date, run_date, hour)
    return hourly_rollup(inputs, hist, run_date, hour)


def hour_history(inputs, start: str, run_date: str, hour: int, clock: Column | None = None) -> History:
    """Customer history of the daily runs from ``start`` to the day before ``run_date``, and of one hour of it."""
    prev = _day_before(run_date)
    customers = _prepared(inputs.customer_feed, start, prev, None).unionByName(_prepared(inputs.customer_feed, run_date, run_date, hour))
    requests = V.validate_erasure_requests(_prepared(inputs.erasure_feed, _day_before(start), prev, None))
    return History(inputs.customer_store, customers, requests, clock=clock)


def hourly_rollup(inputs, hist: History, run_date: str, hour: int) -> DataFrame:
    """Roll-up row of one hour of ``run_date``, with the records that ``hist`` masks on that day."""
    prev = _day_before(run_date)
    cust, prod, tx = feed_stats(inputs, run_date, run_date, hour)
    stats = S.partition_stats([cust, prod, tx]).select(
        "date", "hour", "dataset", "processed", "valid", "invalid", F.lit(0).cast("bigint").alias("anonymized"))
    masked_now = (hist.outcomes().where(F.col("date") == F.lit(prev).cast("date"))
                  .select(F.lit(run_date).cast("date").alias("date"), F.lit(int(hour)).alias("hour"),
                          F.lit(None).cast("string").alias("dataset"), F.lit(0).cast("bigint").alias("processed"),
                          F.lit(0).cast("bigint").alias("valid"), F.lit(0).cast("bigint").alias("invalid"),
                          F.col("records_anonymized").cast("bigint").alias("anonymized")))
    both = stats.unionByName(masked_now)
    return (both.groupBy("date", "hour")
            .agg(F.sort_array(F.collect_set("dataset")).alias("datasets_processed"),
                 F.sum("processed").cast("bigint").alias("total_records"),
                 F.sum("valid").cast("bigint").alias("valid_records"),
                 F.sum("invalid").cast("bigint").alias("invalid_records"),
                 F.sum("anonymized").cast("bigint").alias("anonymized_records")))


__all__ = ["Outputs", "process_customers", "process_products", "process_transactions", "apply_erasure",
           "run_days", "run_hour", "History", "history_for", "hour_history", "hourly_rollup", "read_clean", "read_quarantine"]
