"""Report queries over a folder of input tables.

Each function takes ``(spark, folder)`` and returns a DataFrame: the folder
holds the raw feeds (one row per physical line), the customer and product
stores, the message log and the metric series.  The functions compose the
operators; the jobs that write outputs live in ``feedkeeper.plans.jobs``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.functions.layout import date_value
from feedkeeper.functions import records as R
from feedkeeper.functions.pseudonym import pseudonymous_email as pseudonym_of
from feedkeeper.operators import costs as C
from feedkeeper.operators import dimensions as D
from feedkeeper.operators import erasure as E
from feedkeeper.operators import metrics as M
from feedkeeper.operators import normalize as N
from feedkeeper.operators import reports as RP
from feedkeeper.operators import stats as S
from feedkeeper.operators import validation as V
from feedkeeper.sources import feeds
from feedkeeper.plans import jobs as J
from feedkeeper.session import new_work_dir
from feedkeeper.sources.tables import Tables


# ----------------------------------------------------------------- shared steps

def validated_customers(t: Tables, start=None, end=None, hour=None) -> DataFrame:
    return V.validate_customers(t.prepared("customer_feed", start, end, hour))


def validated_products(t: Tables, start=None, end=None, hour=None) -> DataFrame:
    return V.validate_products(t.prepared("product_feed", start, end, hour))


def validated_erasures(t: Tables, start=None, end=None, hour=None) -> DataFrame:
    return V.validate_erasure_requests(t.prepared("erasure_feed", start, end, hour))


def normalized_transactions(t: Tables, start=None, end=None, hour=None) -> DataFrame:
    return N.normalize(t.prepared("txn_feed", start, end, hour))


def product_dimension(t: Tables, start=None, end=None) -> DataFrame:
    """The raw daily product dimension (all hours of each day)."""
    return D.daily_product_dim(t.prepared("product_feed", start, end))


def validated_transactions(t: Tables, start=None, end=None, hour=None) -> DataFrame:
    """Transaction lines with ``_errors``; priced by their whole day's products."""
    txns = normalized_transactions(t, start, end, hour)
    products_upto = t.prepared("product_feed", None, end)
    dim = product_dimension(t, start, end)
    return C.transaction_errors(txns, C.priced_days(feed_dates(t.txn_feed, start, end), dim, t.product_store, products_upto))


def day_prices(t: Tables) -> DataFrame:
    """The price of every SKU on each date of the transaction feed."""
    products = t.prepared("product_feed")
    return C.priced_days(feed_dates(t.txn_feed), D.daily_product_dim(products), t.product_store, products)


def feed_dates(feed: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct dates of a feed's folders: reads the date column only."""
    return feeds.select_dates(feed, start, end).select(date_value(F.col("feed_date")).alias("date")).distinct()


# ----------------------------------------------------------------- sources

def scan_ndjson(spark: SparkSession, folder: str) -> DataFrame:
    """Every physical line of the transaction feed, with whether it is a JSON object."""
    return feeds.scan_ndjson(Tables(spark, folder).txn_feed)


def scan_partitions(spark: SparkSession, folder: str, date: str = "2026-03-16", hour: int | None = None) -> DataFrame:
    """The transaction lines of one date and optionally one hour."""
    return feeds.scan_partitions(Tables(spark, folder).txn_feed, date, hour)


def feed_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.feed_inventory(Tables(spark, folder).all_feeds())


def hour_spelling_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.hour_spelling_conflicts(Tables(spark, folder).all_feeds())


def malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.malformed_records(Tables(spark, folder).all_feeds())


# ----------------------------------------------------------------- rules

def _all_hours(t: Tables, name: str) -> DataFrame:
    return feeds.prepare(t.feed(name), hours_only=False)


def required_fields(spark: SparkSession, folder: str) -> DataFrame:
    return V.required_product_fields(_all_hours(Tables(spark, folder), "product_feed"))


def email_format(spark: SparkSession, folder: str) -> DataFrame:
    return V.email_format(_all_hours(Tables(spark, folder), "customer_feed"))


def validate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return V.validate_customers(_all_hours(Tables(spark, folder), "customer_feed")) \
        .select("source_path", "line_no", "_errors")


def validate_products(spark: SparkSession, folder: str) -> DataFrame:
    return V.validate_products(_all_hours(Tables(spark, folder), "product_feed")) \
        .select("source_path", "line_no", "_errors")


def validate_erasure_requests(spark: SparkSession, folder: str) -> DataFrame:
    return V.validate_erasure_requests(_all_hours(Tables(spark, folder), "erasure_feed")) \
        .select("source_path", "line_no", "_errors")


def split_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    df = V.split(validated_customers(Tables(spark, folder)))
    return df.select("source_path", "line_no", "is_valid", "_errors")


def validate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction line with its errors; lines of stray hour folders are priced by their date too."""
    t = Tables(spark, folder)
    txns = N.normalize(feeds.prepare(t.txn_feed, hours_only=False))
    return C.transaction_errors(txns, day_prices(t)) \
        .select("source_path", "line_no", "_errors")


def validate_mixed(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the four feeds, validated by its record type; transactions
    are checked as given, without normalisation."""
    t = Tables(spark, folder)
    feeds_of = {"customer": "customer_feed", "product": "product_feed", "transaction": "txn_feed", "erasure": "erasure_feed"}
    lines = [_all_hours(t, name).withColumn("record_type", F.lit(kind)) for kind, name in feeds_of.items()]
    return C.validate_mixed(reduce(DataFrame.unionByName, lines), day_prices(t)) \
        .select("record_type", "source_path", "line_no", "_errors")


# ----------------------------------------------------------------- normalisation

def _objects(t: Tables) -> DataFrame:
    return _all_hours(t, "txn_feed").where(F.col("is_object"))


def normalize_transactions(spark: SparkSession, folder: str) -> DataFrame:
    df = N.normalize(_objects(Tables(spark, folder)))
    return df.select("source_path", "line_no", "normalized", *N.CANONICAL, "item_count")


def resolve_transaction_id(spark: SparkSession, folder: str) -> DataFrame:
    return N.resolve_transaction_id(_objects(Tables(spark, folder)))


def resolve_customer_id(spark: SparkSession, folder: str) -> DataFrame:
    return N.resolve_customer_id(_objects(Tables(spark, folder)))


def first_line_item(spark: SparkSession, folder: str) -> DataFrame:
    return N.first_line_item(_objects(Tables(spark, folder)))


def flat_defaults(spark: SparkSession, folder: str) -> DataFrame:
    return N.flat_defaults(_objects(Tables(spark, folder)))


def line_item_loss(spark: SparkSession, folder: str) -> DataFrame:
    return N.line_item_loss(_objects(Tables(spark, folder)))


# ----------------------------------------------------------------- keyed tables

def daily_product_dim(spark: SparkSession, folder: str) -> DataFrame:
    return product_dimension(Tables(spark, folder)).drop("category")


def latest_customers(spark: SparkSession, folder: str) -> DataFrame:
    return D.latest_customers(Tables(spark, folder).prepared("customer_feed"))


def upsert_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The stored customers with all records of the feed, written as a new snapshot version."""
    t = Tables(spark, folder)
    store = J.Outputs(spark, new_work_dir(spark, "upsert")).customers
    store.write(D.upsert_customers(t.customer_store, t.prepared("customer_feed")), "id")
    return store.read().select("id", "first_name", "last_name", "email", "_errors", "_anonymized")


def product_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The stored products with all valid records of the feed, written as a new snapshot version."""
    t = Tables(spark, folder)
    store = J.Outputs(spark, new_work_dir(spark, "snapshot")).products
    store.write(D.product_snapshot(t.product_store, t.prepared("product_feed")), "sku")
    return store.read().select("sku", "name", "description", "price", "popularity", "category")


def customer_versions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return D.customer_versions(t.customer_store, t.prepared("customer_feed"))


# ----------------------------------------------------------------- lookups and costs

def lookup_customers_by_id(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    keys = (N.normalize(_all_hours(t, "txn_feed")).where(F.col("customer_id").isNotNull()
                                                         & (F.col("customer_id") != "unknown"))
            .select("customer_id").distinct())
    store = t.customer_store.select(F.col("id").alias("customer_id"), "first_name", "last_name", "email",
                                    F.lit(True).alias("_hit"))
    return keys.join(store, "customer_id", "left").select(
        "customer_id", F.coalesce("_hit", F.lit(False)).alias("found"), "first_name", "last_name", "email")


def lookup_customers_by_email(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    email = R.field(F.col("rec"), "email")
    keys = (_all_hours(t, "erasure_feed").where(F.col("is_object") & R.truthy(email))
            .select(R.text(email).alias("email")).distinct())
    return keys.join(t.customer_store.select("email", "id"), "email", "inner")


def lookup_products_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return C.lookup_products(normalized_transactions(t), day_prices(t)).select("source_path", "line_no", "sku", "found", "price")


def orphan_skus(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return C.lookup_products(C.complete(normalized_transactions(t)), day_prices(t)).where(~F.col("found")) \
        .select("source_path", "line_no", "transaction_id", "sku")


def orphan_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Complete transactions whose customer is unknown on their date: not in the
    store and not sent in the customer feed on or before that date."""
    t = Tables(spark, folder)
    lines = C.complete(normalized_transactions(t))
    return C.unknown_customers(lines, t.customer_store, t.prepared("customer_feed")) \
        .select("source_path", "line_no", "transaction_id", "customer_id")


def reconcile_costs(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    out = C.reconcile_costs(normalized_transactions(t), day_prices(t))
    return out.select("source_path", "line_no", "sku", "expected_cost", "actual_cost", "status", "message")


def cost_mismatch_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    out = C.reconcile_costs(normalized_transactions(t), day_prices(t))
    return C.cost_mismatch_by_sku(out)


# ----------------------------------------------------------------- statistics

def daily_quarantine_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, clean transactions (reason NULL) and quarantined ones per reason."""
    return S.daily_reasons(validated_transactions(Tables(spark, folder)))


def quarantine_reasons(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return S.quarantine_reasons([validated_customers(t), validated_products(t), validated_transactions(t)])


def partition_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return S.partition_stats([validated_customers(t), validated_products(t), validated_transactions(t)])


def error_sample(spark: SparkSession, folder: str) -> DataFrame:
    return S.error_sample(validated_transactions(Tables(spark, folder)))


def pseudonymous_email(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).customer_store.select("id", pseudonym_of(F.col("id")).alias("pseudonym"))


# ----------------------------------------------------------------- erasure

# Default parameters of the parameterised reports.
DEFAULT_RUN_DATE = "2026-03-16"
DEFAULT_HOURLY_RUN = ("2026-03-15", 0)


def _requests(t: Tables, start=None, end=None) -> DataFrame:
    return V.validate_erasure_requests(t.prepared("erasure_feed", start, end))


def _span(t: Tables) -> tuple[str, str]:
    """Backfill range of a folder: its first feed date to the day after its last,
    so the last day's requests are applied too."""
    import datetime as dt
    first, last = t.date_span
    return first, (dt.date.fromisoformat(last) + dt.timedelta(days=1)).isoformat()


def due_erasure_requests(spark: SparkSession, folder: str) -> DataFrame:
    return E.due_requests(Tables(spark, folder).prepared("erasure_feed"))


def match_erasure_targets(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    reqs = E.request_rows(_requests(t))
    return E.match_targets(t.customer_store, reqs)


def anonymize_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    targets = E.match_targets(t.customer_store, E.request_rows(_requests(t)))
    return E.anonymize_targets(t.customer_store, targets).select(
        "id", "first_name", "last_name", "email", "_anonymized", "_anonymized_at")


def erasure_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Requests applied one at a time, in arrival order, to the stored customers."""
    t = Tables(spark, folder)
    reqs = E.request_rows(_requests(t), F.lit(E.FAR_FUTURE))
    pairs = E.counted_pairs(E.store_versions(t.customer_store), reqs)
    return E.outcomes(reqs, pairs).select("source_path", "line_no", "outcome", "records_anonymized")


def erasure_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Erasure counts as a backfill over the folder's dates files them, under each request's date and hour."""
    t = Tables(spark, folder)
    start, end = _span(t)
    return J.history_for(t, start, end).erasure_stats()


def customer_store_as_of(spark: SparkSession, folder: str, date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The customer store as the daily runs from the first feed date leave it at the end of ``date``."""
    t = Tables(spark, folder)
    start, _ = _span(t)
    store = J.history_for(t, start, date).final_store()
    return store.select("id", "first_name", "last_name", "email", "_errors", "_anonymized")


def _masked_final(t: Tables) -> tuple[J.History, DataFrame]:
    start, end = _span(t)
    hist = J.history_for(t, start, end)
    masked = hist.final_store().where(F.col("_anonymized")).select("id")
    return hist, masked


def resent_after_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose masked row a later re-sent record replaced, restoring personal data."""
    t = Tables(spark, folder)
    hist, _ = _masked_final(t)
    masked_groups = (hist.pairs.where("counts").groupBy("id", "version")
                     .agg(F.min("effective_date").alias("masked_on")))
    spans = hist.versions.select("id", "version", F.col("vend").alias("resent_on"))
    replaced = masked_groups.join(spans, ["id", "version"]).where(F.col("resent_on").isNotNull())
    first = replaced.groupBy("id").agg(F.min(F.struct("masked_on", "resent_on")).alias("_f"))
    final = hist.final_store().select("id", F.col("_anonymized"))
    return (first.join(final, "id", "left")
            .select("id", "_f.masked_on", "_f.resent_on",
                    F.coalesce(F.col("_anonymized"), F.lit(False)).__invert__().alias("unmasked_at_end")))


def mask_customer_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """The clean customer output with the final store's masking applied, as it is in the written partitions, too."""
    t = Tables(spark, folder)
    masked = _masked_final(t)[1].checkpoint()
    out = J.Outputs(spark, new_work_dir(spark, "masked-outputs"))
    J.write_feed_outputs(out, "customers", validated_customers(t), F.to_json(F.col("rec")))
    J.mask_outputs(spark, out, masked)
    clean = validated_customers(t).where(F.size("_errors") == 0)
    rec = F.col("rec")
    rows = clean.select("source_path", "line_no", R.text(R.field(rec, "id")).alias("id"),
                        R.text(R.field(rec, "first_name")).alias("first_name"),
                        R.text(R.field(rec, "last_name")).alias("last_name"),
                        R.text(R.field(rec, "email")).alias("email"))
    j = rows.join(masked.withColumn("masked", F.lit(True)), "id", "left") \
        .withColumn("masked", F.coalesce("masked", F.lit(False)))
    return E.mask(j, F.col("masked")).select("source_path", "line_no", "id", "first_name", "last_name", "email",
                                             "masked")


def erased_pii_residue(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines still holding the original personal data of customers masked in the final store."""
    t = Tables(spark, folder)
    _, masked = _masked_final(t)
    rec = F.col("rec")
    lines = (feeds.prepare(t.customer_feed, hours_only=False).where(F.col("is_object"))
             .select("source_path", "line_no", R.text(R.field(rec, "id")).alias("id"),
                     R.text(R.field(rec, "first_name")).alias("first_name"),
                     R.text(R.field(rec, "last_name")).alias("last_name"),
                     R.text(R.field(rec, "email")).alias("email")))
    j = lines.join(masked, "id", "left_semi")
    masked_email = pseudonym_of(F.col("id"))
    fields = F.array_compact(F.array(
        F.when(~F.coalesce(F.col("first_name") == F.lit("ANONYMIZED"), F.lit(False)), F.lit("first_name")),
        F.when(~F.coalesce(F.col("last_name") == F.lit("ANONYMIZED"), F.lit(False)), F.lit("last_name")),
        F.when(~F.coalesce(F.col("email") == masked_email, F.lit(False)), F.lit("email"))))
    return j.select("source_path", "line_no", "id", fields.alias("fields")).where(F.size("fields") > 0)


def erasure_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Which request masked which customer in the daily runs over the folder's dates, as written to the log.

    The log has a part for each run date, which a rerun of the date replaces."""
    t = Tables(spark, folder)
    hist = J.history_for(t, *_span(t))
    log = new_work_dir(spark, "audit")
    J.write_audit_log(hist, log)
    return spark.read.parquet(log).select("source_path", "line_no", "id", "run_date", "by_id", "already_masked")


def quarantine_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined records and when they were replaced; the lines are validated once and written, as they are read twice."""
    t, work = Tables(spark, folder), new_work_dir(spark, "backlog")
    RP.keyed_lines({"customers": validated_customers(t), "products": validated_products(t), "transactions": validated_transactions(t)}).write.parquet(work)
    return RP.quarantine_backlog(spark.read.parquet(work))


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return RP.daily_sales(validated_transactions(Tables(spark, folder)))


def stats_rollup(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    start, end = _span(t)
    stats = S.partition_stats([validated_customers(t), validated_products(t), validated_transactions(t)])
    return S.stats_rollup(stats, J.history_for(t, start, end).erasure_stats())


def backfill(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None,
             hour: int | None = None) -> DataFrame:
    """Run the daily job over the folder's whole date range (or ``start``..``end``),
    writing every output, and return the final daily roll-up."""
    t = Tables(spark, folder)
    s0, e0 = _span(t)
    out = J.Outputs(spark, new_work_dir(spark, "backfill"))
    return J.run_days(spark, t, out, start or s0, end or e0, hour)


def daily_batch(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The daily run for ``run_date`` after the runs of every earlier date: roll-up
    rows of the previous day (with its erasure counts) and of the run date."""
    t = Tables(spark, folder)
    start, _ = _span(t)
    out = J.Outputs(spark, new_work_dir(spark, "daily"))
    rollup = J.run_days(spark, t, out, start, run_date)
    prev = J._day_before(run_date)
    return rollup.where(F.col("date").isin(F.lit(prev).cast("date"), F.lit(run_date).cast("date")))


def hourly_batch(spark: SparkSession, folder: str, run_date: str = DEFAULT_HOURLY_RUN[0],
                 hour: int = DEFAULT_HOURLY_RUN[1]) -> DataFrame:
    t = Tables(spark, folder)
    start, _ = _span(t)
    out = J.Outputs(spark, new_work_dir(spark, "hourly"))
    return J.run_hour(spark, t, out, start, run_date, hour)


# ----------------------------------------------------------------- jobs with outputs

def process_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    out = J.Outputs(spark, new_work_dir(spark, "customers"))
    return J.process_customers(spark, t.customer_feed, t.customer_store, out)


def process_products(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    out = J.Outputs(spark, new_work_dir(spark, "products"))
    return J.process_products(spark, t.product_feed, t.product_store, out)


def process_transactions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    out = J.Outputs(spark, new_work_dir(spark, "transactions"))
    return J.process_transactions(spark, t.txn_feed, t.product_feed, t.product_store, t.customer_store, t.customer_feed, out)


def apply_erasure(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    out = J.Outputs(spark, new_work_dir(spark, "erasure"))
    return J.apply_erasure(spark, t.erasure_feed, t.customer_store, out)


def sink_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Clean customer partitions written by the customer job (twice, to show a rerun
    replaces them), read back."""
    t = Tables(spark, folder)
    out = J.Outputs(spark, new_work_dir(spark, "sink-valid"))
    for _ in range(2):
        J.process_customers(spark, t.customer_feed, t.customer_store, out)
    df = J.read_clean(spark, out, "customers", "id string, first_name string, last_name string, email string")
    return df.select("date", "hour", "id", "first_name", "last_name", "email")


def sink_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    out = J.Outputs(spark, new_work_dir(spark, "sink-quarantine"))
    for _ in range(2):
        J.process_customers(spark, t.customer_feed, t.customer_store, out)
    q = J.read_quarantine(spark, out, "customers")
    return q.select("date", "hour", F.col("_source_path").alias("source_path"), F.col("_line_no").alias("line_no"),
                    "_errors")


def sink_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-partition statistics of all four feeds as the backfill writes them, read back."""
    t = Tables(spark, folder)
    s0, e0 = _span(t)
    out = J.Outputs(spark, new_work_dir(spark, "sink-stats"))
    J.run_days(spark, t, out, s0, e0)
    parts = []
    for ds in ["customers", "products", "transactions"]:
        parts.append(spark.read.schema(f"{J.STATS_SCHEMA}, date date").json(out.stats(ds))
                     .select("dataset", "date", "hour", "processed", "valid", "invalid"))
    er = (spark.read.schema(f"{J.ERASURE_STATS_SCHEMA}, date date").json(out.stats("erasure-requests"))
          .select(F.lit("erasure-requests").alias("dataset"), "date", "hour", "processed",
                  F.col("successful").alias("valid"), F.col("failed").alias("invalid")))
    res = er
    for p in parts:
        res = res.unionByName(p)
    return res


# ----------------------------------------------------------------- metrics

def running_counters(spark: SparkSession, folder: str) -> DataFrame:
    return M.running_counters(Tables(spark, folder).run_metrics)


def duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return M.duration_histogram(Tables(spark, folder).run_metrics)


def processing_rate(spark: SparkSession, folder: str) -> DataFrame:
    return M.processing_rate(Tables(spark, folder).run_metrics)


def latency_p95(spark: SparkSession, folder: str) -> DataFrame:
    return M.latency_p95(Tables(spark, folder).run_metrics)


def latency_p95_approx(spark: SparkSession, folder: str) -> DataFrame:
    return M.latency_p95_approx(Tables(spark, folder).run_metrics)


# ----------------------------------------------------------------- messages

def _all_parsed_feeds(t: Tables) -> DataFrame:
    """Every line of the four feeds, parsed (all folders, stray hours included)."""
    out = None
    for feed in t.all_feeds():
        df = feeds.parsed(feed)
        out = df if out is None else out.unionByName(df)
    return out
