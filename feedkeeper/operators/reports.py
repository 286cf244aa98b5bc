"""Reports over the validated records of all feeds: sales, and what is still in quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedkeeper.functions import layout
from feedkeeper.functions import records as R


def daily_sales(transactions: DataFrame) -> DataFrame:
    """Sales per date and product category from validated transactions with their product's ``category``.

    Of records with one transaction id only the last received counts, on its own date.
    Amounts add up as exact decimals; what is no finite number counts as 0.
    """
    values = ["date", "category", "customer_id", "quantity", "total_cost"]
    valid = transactions.where(F.size("_errors") == 0)
    last = valid.groupBy("transaction_id").agg(F.max_by(F.struct(*values), layout.arrival_struct()).alias("_v")).select("_v.*")

    def total(name: str, kind: str) -> Column:
        return F.sum(F.coalesce(R.to_decimal(F.col(name)), F.lit(0))).cast(kind)

    return last.groupBy("date", "category").agg(
        F.count("*").alias("transactions"), F.count_distinct("customer_id").alias("customers"),
        total("quantity", "decimal(38,6)").alias("quantity"), total("total_cost", "decimal(38,2)").alias("revenue"))


def record_key(dataset: str) -> Column:
    """What names a record in its dataset; null if it has no such value."""
    if dataset == "transactions":
        return F.when(F.col("transaction_id") != "", F.col("transaction_id"))
    value = R.field(F.col("rec"), {"customers": "id", "products": "sku"}[dataset])
    return F.when(R.truthy(value), R.text(value))


def keyed_lines(validated: dict[str, DataFrame]) -> DataFrame:
    """The validated lines of all datasets with their ``record_key``, errors and arrival order."""
    lines = None
    for dataset, rows in validated.items():
        part = rows.select(F.lit(dataset).alias("dataset"), "source_path", "line_no", "date", record_key(dataset).alias("record_key"), "_errors",
                           layout.arrival_struct().alias("_order"))
        lines = part if lines is None else lines.unionByName(part)
    return lines


def quarantine_backlog(lines: DataFrame) -> DataFrame:
    """Every invalid record of ``keyed_lines`` with the date on which a later valid one of the same key replaced it.

    Only that date is wanted, so a record is compared with the last valid one of its key on its
    own day, and otherwise with the days after it. Thus no key's records are ever sorted.
    """
    good = F.size("_errors") == 0
    key = ["dataset", "record_key"]
    days = lines.where(F.col("record_key").isNotNull()).groupBy(*key, "date").agg(F.max(F.when(good, F.col("_order"))).alias("_last"))
    later = Window.partitionBy(*key).orderBy("date").rowsBetween(1, Window.unboundedFollowing)
    days = days.withColumn("_next", F.min(F.when(F.col("_last").isNotNull(), F.col("date"))).over(later))
    return lines.where(~good).join(days, [*key, "date"], "left").select(
        "dataset", "source_path", "line_no", "date", "record_key", "_errors",
        F.when(F.col("_last") > F.col("_order"), F.col("date")).otherwise(F.col("_next")).alias("resolved_on"))
