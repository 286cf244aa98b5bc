"""Price lookups and the cost check of transactions.

Each transaction is priced by its day's raw product dimension.  A day with
no product rows at all falls back to the product snapshot as it stood at the
start of that day; the choice is made per day, never per SKU.  The prices are a
table with one row per day and SKU, joined to the lines, which are read once;
adaptive execution splits a best-selling SKU on the line side and broadcasts
the prices when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedkeeper.functions import amounts as A
from feedkeeper.functions import records as R
from feedkeeper.operators import dimensions as D
from feedkeeper.operators import validation as V

MISMATCH_REASON = "Total cost does not match expected cost"


def complete(txns: DataFrame) -> DataFrame:
    """Normalised lines whose five canonical fields are all non-null."""
    cond = F.col("normalized")
    for c in ["transaction_id", "customer_id", "sku", "quantity", "total_cost"]:
        cond = cond & F.col(c).isNotNull()
    return txns.where(cond)


def unknown_customers(lines: DataFrame, store: DataFrame, customers: DataFrame) -> DataFrame:
    """Transaction lines whose customer is neither in the store nor sent in the feed on or before their date."""
    id_v = R.field(F.col("rec"), "id")
    seen = (customers.where(F.col("is_object") & R.truthy(id_v))
            .groupBy(R.text(id_v).alias("customer_id")).agg(F.min("date").alias("_since")))
    stored = store.select(F.col("id").alias("customer_id"), F.lit("0001-01-01").cast("date").alias("_since"))
    known = stored.unionByName(seen).groupBy("customer_id").agg(F.min("_since").alias("_since"))
    return (lines.join(known, "customer_id", "left")
            .where(~F.coalesce(F.col("_since") <= F.col("date"), F.lit(False))).drop("_since"))


def priced_days(dates: DataFrame, dim: DataFrame, store: DataFrame, products: DataFrame) -> DataFrame:
    """``date, sku, found, price, category`` for every SKU with a price on each of ``dates``.

    A day with dimension rows prices by them; a day without any uses the
    snapshot as it stood at the start of that day.  The snapshot is a set of
    validity intervals per SKU (the stored price from the start, each day's
    last valid price from the next day on), matched to the days without
    dimension rows.  Those days are at most the calendar days of ``dates``,
    so they are broadcast.  The result prices lines by an equi-join on
    (date, sku) without first collecting the lines' keys, so the lines are
    read once.
    """
    values = ["price", "category"]
    dim_rows = dim.select("date", "sku", F.lit(True).alias("found"), *values)
    no_dim = dates.select("date").distinct().join(dim.select("date").distinct(), "date", "left_anti")
    valid = D.valid_product_rows(products).select("sku", "date", F.col("_order"), F.col("price").cast("string").alias("price"), "category")
    day_last = valid.groupBy("sku", "date").agg(F.max_by(F.struct(*values), "_order").alias("_v"))
    changes = store.select("sku", F.lit(None).cast("date").alias("_from"), F.col("price").cast("string").alias("price"), "category").unionByName(
        day_last.select("sku", F.date_add("date", 1).alias("_from"), "_v.*"))
    intervals = changes.withColumn(
        "_to", F.lead("_from").over(Window.partitionBy("sku").orderBy(F.col("_from").asc_nulls_first())))
    d = F.broadcast(no_dim).alias("d")
    inside = ((F.col("_from").isNull() | (F.col("_from") <= F.col("d.date")))
              & (F.col("_to").isNull() | (F.col("d.date") < F.col("_to"))))
    snap = intervals.join(d, inside).select(F.col("d.date").alias("date"), "sku", F.lit(True).alias("found"), *values)
    return dim_rows.unionByName(snap)


def lookup_products(txns: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``found``, ``price`` (text) and ``category`` to normalised lines with a non-null sku."""
    lines = txns.where(F.col("normalized") & F.col("sku").isNotNull())
    return lines.join(prices, ["date", "sku"], "left").withColumn("found", F.coalesce("found", F.lit(False)))


def cost_check(priced_lines: DataFrame) -> DataFrame:
    """Add ``expected_cost, actual_cost, status, message`` to found, complete lines.

    Amounts are exact decimals from JSON numbers or numeric strings; a
    difference of exactly one cent passes.  Both costs are NULL where the
    format is bad; a cost from 10^26 up fits the message, but not its column.
    """
    work = R.materialize(priced_lines, {"_expected": A.times(F.col("price"), F.col("quantity")), "_actual": A.plain(F.col("total_cost"))})
    expected, actual = F.col("_expected"), F.col("_actual")
    work = R.materialize(work, {"_near": A.near(expected, actual)})
    status = F.when(F.col("_near").isNull(), "bad_format").when(F.col("_near"), "ok").otherwise("mismatch")
    message = (F.when(F.col("_near").isNull(), F.lit(V.COST_FORMAT))
               .when(~F.col("_near"), F.concat(F.lit("Total cost "), A.money(actual), F.lit(" does not match expected cost "), A.money(expected))))
    return work.withColumns({
        "expected_cost": F.when(F.col("_near").isNotNull(), expected).try_cast("decimal(38,12)"),
        "actual_cost": F.when(F.col("_near").isNotNull(), actual).try_cast("decimal(38,12)"),
        "status": status, "message": message,
    }).drop("_expected", "_actual", "_near")


def reconcile_costs(txns: DataFrame, prices: DataFrame) -> DataFrame:
    """Cost check of complete lines whose SKU is found for their day."""
    return cost_check(lookup_products(complete(txns), prices).where(F.col("found")))


def transaction_errors(txns: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``_errors`` and ``sku_found`` to every normalised transaction line.

    Order: ``Invalid JSON``, ``Could not normalize ...``, missing fields (and
    nothing more), then the cost check when the SKU is found.  ``prices`` holds
    ``sku, found, price``, by ``date`` (see ``priced_days``) or for all days.
    """
    missing = V._errors(*[F.when(F.col(c).isNull(), F.lit(V.MISSING + c))
                          for c in ["transaction_id", "customer_id", "sku", "quantity", "total_cost"]])
    base = R.materialize(txns.withColumn("_missing", F.when(F.col("normalized"), missing)),
                         {"_comp": F.coalesce(F.col("normalized") & (F.size("_missing") == 0), F.lit(False))})
    priced = base.join(prices, [c for c in ("date", "sku") if c in prices.columns], "left").withColumn(
        "found", F.when(F.col("_comp"), F.coalesce("found", F.lit(False))))
    checked = cost_check(priced)
    cost_err = F.when(F.col("found") & (F.col("status") != "ok"), F.array(F.col("message"))) \
        .otherwise(F.array().cast("array<string>"))
    errors = (F.when(~F.col("is_object"), F.array(F.lit(V.INVALID_JSON)))
              .when(~F.col("normalized"), F.array(F.lit(V.NOT_NORMALIZED)))
              .when(~F.col("_comp"), F.col("_missing"))
              .otherwise(cost_err))
    out = R.materialize(checked, {"_errors": errors}).drop("expected_cost", "actual_cost", "status", "message")
    return out.withColumnRenamed("found", "sku_found").drop("_missing", "_comp", "price")


def validate_mixed(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``_errors`` to parsed lines of any kind by the rules for their ``record_type``.

    A transaction is checked as given, so it must carry the canonical fields
    itself.  A record of another type gets ``Unknown record type: <type>``.
    """
    rec, kind = F.col("rec"), F.col("record_type")
    raw = {c: R.text(R.field(rec, c)) for c in ["transaction_id", "customer_id", "sku", "quantity", "total_cost"]}
    is_sale = F.coalesce(kind == "transaction", F.lit(False))
    sales = R.materialize(lines.where(is_sale), {"normalized": F.col("is_object"), **raw})
    unknown = F.concat(F.lit("Unknown record type: "), F.coalesce(kind, F.lit("null")))
    errors = (F.when(rec.isNull(), F.array(F.lit(V.INVALID_JSON)))
              .when(kind == "customer", V.customer_errors(rec))
              .when(kind == "product", V.product_errors(rec))
              .when(kind == "erasure", V.erasure_errors(rec))
              .otherwise(F.array(unknown)))
    columns = [*lines.columns, "_errors"]
    return transaction_errors(sales, prices).select(columns).unionByName(
        lines.where(~is_sale).withColumn("_errors", errors).select(columns))


def reason_of(message):
    """Cost mismatch messages count under one reason."""
    return F.when(message.startswith("Total cost ") & message.contains("does not match expected cost"),
                  F.lit(MISMATCH_REASON)).otherwise(message)


def cost_mismatch_by_sku(reconciled: DataFrame) -> DataFrame:
    diff = F.abs(F.col("expected_cost") - F.col("actual_cost"))
    return reconciled.groupBy("date", "sku").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.col("status") == "mismatch").alias("mismatches"),
        F.count_if(F.col("status") == "bad_format").alias("bad_format"),
        F.coalesce(F.sum(F.when(F.col("status") == "mismatch", diff)), F.lit(0)).cast("decimal(38,12)")
        .alias("abs_difference"))
