"""Erasure: match requests to stored customers, mask them and count outcomes.

Requests are applied one at a time in arrival order, and a masked
customer's email becomes its pseudonym, so a later request by the old email
no longer matches while a request by id matches again.  Instead of a loop,
the jobs build every (request, customer version) pair with equi-joins and
derive the sequential outcome:

* a customer *version* is the customer's state over a span of days (a stored
  row, then each day's last upserted record), valid from its day until the
  next version's day;
* a request sees the version current on its effective day (erasure runs after
  that day's customer upserts);
* within one version, the first request naming it by id or by its email masks
  it; later requests count when they name it by id or by its pseudonym.

The first masking request per version is a grouped minimum joined back, so a
customer named by many requests never becomes one sorted group.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedkeeper.functions import records as R
from feedkeeper.functions.pseudonym import MASKED_NAME, pseudonymous_email
from feedkeeper.operators import dimensions as D

FAR_FUTURE = _dt.date(9999, 12, 31)
ORDER_COLS = ["date", "hour", "hour_len", "source_path", "line_no"]


def request_rows(validated: DataFrame, effective: Column | None = None) -> DataFrame:
    """Requests with their keys, failure flag and arrival order.

    ``validated`` is a prepared request feed with ``_errors``.  Falsy keys
    are ignored.  ``effective`` is the day a request is applied (default: the
    day after the request's date).
    """
    rec = F.col("rec")
    cid, email = R.field(rec, "customer-id"), R.field(rec, "email")
    eff = effective if effective is not None else F.date_add(F.col("date"), 1)
    return validated.select(
        "source_path", "line_no", "date", "hour", "hour_len",
        F.when(F.col("is_object") & R.truthy(cid), R.text(cid)).alias("req_id"),
        F.when(F.col("is_object") & R.truthy(email), R.text(email)).alias("req_email"),
        (~F.col("is_object") | (F.size("_errors") > 0)).alias("failed"),
        eff.alias("effective_date"),
        F.struct(eff.alias("e"),
                 *[F.col(c).alias(f"k{i}") for i, c in enumerate(ORDER_COLS)]).alias("_order"))


def due_requests(requests: DataFrame) -> DataFrame:
    """Every request line with the date it is due: the day after its own."""
    return requests.select("source_path", "line_no", F.col("date").alias("request_date"),
                           F.date_add("date", 1).alias("effective_date"))


def store_versions(store: DataFrame) -> DataFrame:
    """The stored rows as version 0, valid forever (no later records)."""
    s = D.normalize_customer_store(store)
    return s.select(*D.CUSTOMER_STORE_COLUMNS, F.lit(0).alias("version"),
                    F.lit(None).cast("date").alias("vstart"), F.lit(None).cast("date").alias("vend"))


def day_versions(store: DataFrame, customers: DataFrame, clock: Column | None = None) -> DataFrame:
    """Version 0 (stored row) plus each day's last record per id, with validity spans.

    ``vstart`` is the day a version takes effect (NULL for the stored row) and
    ``vend`` the next version's day (NULL for the last).  Same-day records
    collapse to the day's last one, which is the state erasure sees.
    """
    rows = D.customer_rows(customers, clock)
    cols = D.CUSTOMER_STORE_COLUMNS[1:]
    daily = (rows.groupBy("id", "date")
             .agg(F.max_by(F.struct(*cols), "_order").alias("_v"))
             .select("id", *[F.col(f"_v.{c}").alias(c) for c in cols], F.col("date").alias("vstart")))
    firsts = daily.groupBy("id").agg(F.min("vstart").alias("_first"))
    base = store_versions(store).drop("vend").join(firsts, "id", "left") \
        .withColumnRenamed("_first", "vend")
    w = Window.partitionBy("id").orderBy("vstart")
    later = (daily.withColumn("vend", F.lead("vstart").over(w))
             .withColumn("version", F.row_number().over(w)))
    return base.unionByName(later.select(*base.columns))


def _current(versions: DataFrame, on_col: str, reqs: DataFrame, key_col: str, flag: str) -> DataFrame:
    """Pairs of requests and the version current on the request's day, joined on a key."""
    v = versions.select("id", "version", "vstart", "vend", F.col(on_col).alias("_k"))
    r = reqs.where(F.col(key_col).isNotNull()).select("source_path", "line_no", "_order", "effective_date",
                                                      F.col(key_col).alias("_k"))
    j = r.join(v, "_k")
    in_span = ((F.col("vstart").isNull() | (F.col("vstart") <= F.col("effective_date")))
               & (F.col("vend").isNull() | (F.col("effective_date") < F.col("vend"))))
    return j.where(in_span).select("source_path", "line_no", "_order", "effective_date", "id", "version",
                                   F.lit(True).alias(flag))


def candidate_pairs(versions: DataFrame, reqs: DataFrame) -> DataFrame:
    """(request, customer version) pairs by id, by the version's email and by pseudonym."""
    with_pseudo = versions.withColumn("_pseudo", pseudonymous_email(F.col("id")))
    by_id = _current(with_pseudo, "id", reqs, "req_id", "by_id")
    by_email = _current(with_pseudo, "email", reqs, "req_email", "by_email")
    by_pseudo = _current(with_pseudo, "_pseudo", reqs, "req_email", "by_pseudo")
    both = by_id.unionByName(by_email, allowMissingColumns=True).unionByName(by_pseudo, allowMissingColumns=True)
    keys = ["source_path", "line_no", "id", "version"]
    return both.groupBy(*keys).agg(
        F.first("_order").alias("_order"), F.first("effective_date").alias("effective_date"),
        F.coalesce(F.bool_or("by_id"), F.lit(False)).alias("by_id"),
        F.coalesce(F.bool_or("by_email"), F.lit(False)).alias("by_email"),
        F.coalesce(F.bool_or("by_pseudo"), F.lit(False)).alias("by_pseudo"))


def counted_pairs(versions: DataFrame, reqs: DataFrame) -> DataFrame:
    """Candidate pairs with ``counts``: whether the request masked that customer."""
    pairs = candidate_pairs(versions, reqs)
    firsts = (pairs.where(F.col("by_id") | F.col("by_email"))
              .groupBy("id", "version").agg(F.min("_order").alias("_first")))
    j = pairs.join(firsts, ["id", "version"], "left")
    counts = F.coalesce((F.col("_order") == F.col("_first"))
                        | ((F.col("_order") > F.col("_first")) & (F.col("by_id") | F.col("by_pseudo"))),
                        F.lit(False))
    return j.withColumn("counts", counts)


def outcomes(reqs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each request's outcome and the number of customers it masked."""
    per_req = (pairs.where("counts").groupBy("source_path", "line_no")
               .agg(F.count(F.lit(1)).alias("_n")))
    return (reqs.join(per_req, ["source_path", "line_no"], "left")
            .withColumn("records_anonymized", F.coalesce("_n", F.lit(0)).cast("int"))
            .withColumn("outcome", F.when(F.col("failed"), F.lit("failed")).otherwise(F.lit("successful")))
            .drop("_n"))


def audit_entries(versions: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per request and customer that it masked, without names or emails: on which run date, by which key, and
    whether the customer was masked just before."""
    stored = versions.where("_anonymized").select("id", "version", F.lit(True).alias("_stored"))
    return pairs.where("counts").join(stored, ["id", "version"], "left").select(
        "source_path", "line_no", "id", F.col("effective_date").alias("run_date"), "by_id",
        (F.coalesce("_stored", F.lit(False)) | F.coalesce(F.col("_order") > F.col("_first"), F.lit(False))).alias("already_masked"))


def mask(df: DataFrame, masked: Column, clock: Column | None = None) -> DataFrame:
    """Replace names and email of rows where ``masked`` holds; keep id and other fields."""
    clock = clock if clock is not None else F.current_timestamp()
    out = df.withColumns({
        "first_name": F.when(masked, F.lit(MASKED_NAME)).otherwise(F.col("first_name")),
        "last_name": F.when(masked, F.lit(MASKED_NAME)).otherwise(F.col("last_name")),
        "email": F.when(masked, pseudonymous_email(F.col("id"))).otherwise(F.col("email")),
    })
    if "_anonymized" in df.columns:
        out = out.withColumn("_anonymized", F.when(masked, F.lit(True)).otherwise(F.col("_anonymized")))
    if "_anonymized_at" in df.columns:
        out = out.withColumn("_anonymized_at", F.when(masked, clock).otherwise(F.col("_anonymized_at")))
    return out


def final_store(versions: DataFrame, pairs: DataFrame, as_of: Column | None = None,
                clock: Column | None = None) -> DataFrame:
    """The store after all upserts and requests: each id's last version, masked if a
    request masked that version.  ``as_of`` limits the versions to days up to it."""
    v = versions if as_of is None else versions.where(F.col("vstart").isNull() | (F.col("vstart") <= as_of))
    last = (v.groupBy("id").agg(F.max_by(F.struct(*[c for c in v.columns if c != "id"]), "version").alias("_v"))
            .select("id", "_v.*"))
    hit = pairs.where("counts").groupBy("id", "version").agg(F.lit(True).alias("_hit"))
    j = last.join(hit, ["id", "version"], "left")
    return mask(j, F.coalesce(F.col("_hit"), F.lit(False)), clock).select(*D.CUSTOMER_STORE_COLUMNS)


def match_targets(store: DataFrame, reqs: DataFrame) -> DataFrame:
    """Each request paired with every stored customer it names by id or email, once."""
    s = D.normalize_customer_store(store)
    r = reqs.select("source_path", "line_no", "req_id", "req_email")
    by_id = r.join(s.select(F.col("id").alias("req_id"), F.col("id")), "req_id").select(
        "source_path", "line_no", "id", F.lit(True).alias("by_id"))
    by_email = r.join(s.select(F.col("email").alias("req_email"), "id"), "req_email").select(
        "source_path", "line_no", "id", F.lit(False).alias("by_id"))
    return by_id.unionByName(by_email).groupBy("source_path", "line_no", "id").agg(
        F.bool_or("by_id").alias("by_id"))


def anonymize_targets(store: DataFrame, targets: DataFrame, clock: Column | None = None) -> DataFrame:
    """The store with every targeted id masked."""
    s = D.normalize_customer_store(store)
    ids = targets.select("id").distinct().withColumn("_hit", F.lit(True))
    return mask(s.join(ids, "id", "left"), F.coalesce(F.col("_hit"), F.lit(False)), clock).drop("_hit")


# Reference SQL (DuckDB dialect) over ``erasure_feed``: every request line of
# an hour folder 0-23 is due the day after its own date.
DUE_ERASURE_REQUESTS_SQL = """
SELECT source_path, line_no, CAST(feed_date AS DATE) AS request_date,
       CAST(CAST(feed_date AS DATE) + INTERVAL 1 DAY AS DATE) AS effective_date
FROM erasure_feed
WHERE regexp_full_match(feed_hour, '[0-9]+') AND TRY_CAST(feed_hour AS INTEGER) BETWEEN 0 AND 23
"""
