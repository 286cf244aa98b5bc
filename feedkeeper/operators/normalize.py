"""Flatten the transaction shapes into five canonical fields.

A record with all of ``transaction_id, customer_id, sku, quantity,
total_cost`` is kept as it is.  Otherwise the id and the customer are looked
up among alternative keys, and sku, quantity and total come from the first
line item of ``purchases.products`` or ``items`` (later items are dropped, and
counted in ``item_count``), or from flat defaults when a top-level ``sku`` is
present.  Values are text; computed totals are exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.functions import amounts as A
from feedkeeper.functions import records as R

CANONICAL = ["transaction_id", "customer_id", "sku", "quantity", "total_cost"]


def _all_canonical(rec: Column) -> Column:
    cond = F.lit(True)
    for k in CANONICAL:
        cond = cond & R.present(rec, k)
    return cond


def transaction_id(rec: Column) -> tuple[Column, Column]:
    """(id text, resolved): ``transaction_id``, else ``id``, else the first key
    ending in ``id`` whose value is a JSON string, in document order."""
    fallback = R.first_entry_value(rec, lambda k: k.endswith("id"))
    value = (F.when(R.present(rec, "transaction_id"), R.text(R.field(rec, "transaction_id")))
             .when(R.present(rec, "id"), R.text(R.field(rec, "id")))
             .otherwise(R.string_value(fallback)))
    resolved = R.present(rec, "transaction_id") | R.present(rec, "id") | fallback.isNotNull()
    return value, resolved


def customer_id(rec: Column) -> Column:
    """``customer_id``, else ``customer.id``, else ``user_id``, else the first key
    starting with ``customer`` or ``user`` holding a string, else ``unknown``."""
    cust = R.field(rec, "customer")
    cust_id = R.path(cust, "$.id")
    fallback = R.first_entry_value(rec, lambda k: k.startswith("customer") | k.startswith("user"))
    return (F.when(R.present(rec, "customer_id"), R.text(R.field(rec, "customer_id")))
            .when(cust_id.isNotNull(), R.text(cust_id))
            .when(R.present(rec, "user_id"), R.text(R.field(rec, "user_id")))
            .when(fallback.isNotNull(), R.string_value(fallback))
            .otherwise(F.lit("unknown")))


def item_source(rec: Column) -> tuple[Column, Column, Column]:
    """(items array<variant>, source name, present) of the first non-empty item array."""
    products = R.array_items(R.path(R.field(rec, "purchases"), "$.products"))
    items = R.array_items(R.field(rec, "items"))
    use_products = F.coalesce(F.size(products) > 0, F.lit(False))
    use_items = F.coalesce(F.size(items) > 0, F.lit(False))
    arr = F.when(use_products, products).when(use_items, items)
    source = F.when(use_products, F.lit("purchases")).when(use_items, F.lit("items"))
    return arr, source, use_products | use_items


def _product_text(price_text: Column, qty_text: Column) -> Column:
    texts = F.struct(price_text.alias("price"), qty_text.alias("count"))
    return R.once(texts, lambda pair: A.times(pair["price"], pair["count"]))


def line_item_fields(item: Column) -> tuple[Column, Column, Column]:
    """(sku, quantity, total) of one line item, as text."""
    sku_v, pid_v = R.path(item, "$.sku"), R.path(item, "$.product_id")
    sku = (F.when(R.truthy(sku_v), R.text(sku_v))
           .when(R.truthy(pid_v), R.text(pid_v))
           .otherwise(F.lit("unknown")))
    qty_v = R.path(item, "$.quantity")
    qty = F.when(qty_v.isNotNull(), R.text(qty_v)).otherwise(F.lit("1"))
    total_v, price_v = R.path(item, "$.total"), R.path(item, "$.price")
    total = (F.when(total_v.isNotNull(), R.text(total_v))
             .when(price_v.isNotNull(), _product_text(R.text(price_v), qty))
             .otherwise(F.lit("0")))
    return sku, qty, total


def flat_fields(rec: Column) -> tuple[Column, Column, Column]:
    """(sku, quantity, total) of a flat record: total is ``total_cost``, else
    ``price`` (not multiplied by quantity), else 0."""
    sku = R.text(R.field(rec, "sku"))
    qty = F.when(R.present(rec, "quantity"), R.text(R.field(rec, "quantity"))).otherwise(F.lit("1"))
    total = (F.when(R.present(rec, "total_cost"), R.text(R.field(rec, "total_cost")))
             .when(R.present(rec, "price"), R.text(R.field(rec, "price")))
             .otherwise(F.lit("0")))
    return sku, qty, total


def normalize(df: DataFrame) -> DataFrame:
    """Add ``normalized, transaction_id, customer_id, sku, quantity, total_cost,
    item_count`` to a parsed transaction feed (``rec`` from the record parser).

    The work is staged: the shape tests and the first line item are
    materialised once per row, then the five fields, so no stage refers to a
    re-computed parse of the record.
    """
    rec = F.col("rec")
    canonical = _all_canonical(rec)
    tid, resolved = transaction_id(rec)
    arr, _, has_items = item_source(rec)
    has_sku = R.present(rec, "sku")
    work = R.materialize(df, {
        "_canon": canonical,
        "_item": F.try_element_at(arr, F.lit(1)),
        "_n_items": F.size(arr),
        "_has_items": has_items,
        "_ok": canonical | (resolved & (has_items | has_sku)),
    })
    item = F.col("_item")
    i_sku, i_qty, i_total = line_item_fields(item)
    f_sku, f_qty, f_total = flat_fields(rec)
    ok, canon, use_items = F.col("_ok"), F.col("_canon"), F.col("_has_items") & ~F.col("_canon")

    def pick(canon_val: Column, norm_val: Column) -> Column:
        return F.when(ok, F.when(canon, canon_val).otherwise(norm_val))

    out = R.materialize(work, {
        "normalized": F.coalesce(ok, F.lit(False)),
        "transaction_id": pick(R.text(R.field(rec, "transaction_id")), tid),
        "customer_id": pick(R.text(R.field(rec, "customer_id")), customer_id(rec)),
        "sku": pick(R.text(R.field(rec, "sku")), F.when(use_items, i_sku).otherwise(f_sku)),
        "quantity": pick(R.text(R.field(rec, "quantity")), F.when(use_items, i_qty).otherwise(f_qty)),
        "total_cost": pick(R.text(R.field(rec, "total_cost")), F.when(use_items, i_total).otherwise(f_total)),
        "item_count": F.when(ok, F.when(use_items, F.col("_n_items")).otherwise(F.lit(1))).cast("int"),
    })
    return out.drop("_canon", "_item", "_n_items", "_has_items", "_ok")


def resolve_transaction_id(df: DataFrame) -> DataFrame:
    tid, resolved = transaction_id(F.col("rec"))
    return df.select("source_path", "line_no", tid.alias("transaction_id"), resolved.alias("resolved"))


def resolve_customer_id(df: DataFrame) -> DataFrame:
    return df.select("source_path", "line_no", customer_id(F.col("rec")).alias("customer_id"))


def first_line_item(df: DataFrame) -> DataFrame:
    arr, source, has_items = item_source(F.col("rec"))
    work = df.withColumns({"_item": F.try_element_at(arr, F.lit(1)), "source": source}).where(has_items)
    sku, qty, total = line_item_fields(F.col("_item"))
    return work.select("source_path", "line_no", "source", sku.alias("sku"), qty.alias("quantity"),
                       total.alias("total_cost"))


def flat_defaults(df: DataFrame) -> DataFrame:
    _, _, has_items = item_source(F.col("rec"))
    sku, qty, total = flat_fields(F.col("rec"))
    return (df.where(R.present(F.col("rec"), "sku") & ~has_items)
            .select("source_path", "line_no", sku.alias("sku"), qty.alias("quantity"), total.alias("total_cost")))


def line_item_loss(df: DataFrame) -> DataFrame:
    """Transactions whose item array has two or more elements: what normalisation drops."""
    arr, _, _ = item_source(F.col("rec"))
    tid, _ = transaction_id(F.col("rec"))

    def item_value(item: Column) -> Column:
        total_v, price_v, qty_v = R.path(item, "$.total"), R.path(item, "$.price"), R.path(item, "$.quantity")
        qty = F.when(qty_v.isNotNull(), R.text(qty_v)).otherwise(F.lit("1"))
        return F.when(total_v.isNotNull(), R.to_decimal(R.text(total_v)).cast("decimal(38,17)")) \
            .otherwise(_product_text(R.text(price_v), qty).try_cast("decimal(38,17)"))

    work = df.withColumn("_arr", arr).where(F.coalesce(F.size("_arr") >= 2, F.lit(False)))
    rest = F.slice(F.col("_arr"), 2, F.size("_arr") - 1)
    values = F.transform(rest, item_value)
    any_bad = F.exists(values, lambda v: v.isNull())
    total = F.aggregate(values, F.lit(0).cast("decimal(38,17)"), lambda acc, v: (acc + v).cast("decimal(38,17)"))
    return work.select(
        "source_path", "line_no", tid.alias("transaction_id"),
        F.size("_arr").cast("int").alias("item_count"),
        (F.size("_arr") - 1).cast("int").alias("dropped_items"),
        F.when(~any_bad, total).cast("decimal(38,6)").alias("dropped_value"))
