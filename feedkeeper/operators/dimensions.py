"""Keyed tables built with last-record-wins.

"Last" is arrival order: date, hour, length of the hour spelling, file, line.
Latest-per-key is a ``max_by`` aggregate, which combines map-side before the
shuffle, so a key holding a large share of the rows never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedkeeper.functions import layout
from feedkeeper.functions import records as R
from feedkeeper.operators import validation as V

CUSTOMER_STORE_COLUMNS = ["id", "first_name", "last_name", "email", "updated_at", "_anonymized",
                          "_anonymized_at", "_errors", "_extras"]
PRODUCT_STORE_COLUMNS = ["sku", "name", "description", "price", "popularity", "category", "updated_at"]


def _latest(df: DataFrame, keys: list[str], order: Column, value_cols: list[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order``."""
    packed = F.max_by(F.struct(*value_cols), order).alias("_v")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def daily_product_dim(products: DataFrame) -> DataFrame:
    """Per (date, sku): the day's last raw product record, valid or not.

    ``products`` is a prepared product feed (hour folders 0-23, parsed).  A
    price sent in hour 20 applies to the whole day.  ``price`` is text.
    """
    rec = F.col("rec")
    sku_v = R.field(rec, "sku")
    rows = (products.where(F.col("is_object") & R.truthy(sku_v))
            .select("date", R.text(sku_v).alias("sku"), R.text(R.field(rec, "price")).alias("price"),
                    R.text(R.field(rec, "category")).alias("category"), "source_path", "line_no", layout.arrival_struct().alias("_order")))
    return _latest(rows, ["date", "sku"], F.col("_order"), ["price", "category", "source_path", "line_no"])


def valid_product_rows(products: DataFrame, order: Column | None = None) -> DataFrame:
    """Valid product records as snapshot rows, with their arrival order (or ``order``)."""
    rec = F.col("rec")
    valid = V.validate_products(products).where(F.size("_errors") == 0)
    return valid.select(
        R.text(R.field(rec, "sku")).alias("sku"),
        R.text(R.field(rec, "name")).alias("name"),
        R.text(R.field(rec, "description")).alias("description"),
        R.numeric_text(R.text(R.field(rec, "price"))).try_cast("decimal(18,6)").alias("price"),
        R.to_double(R.text(R.field(rec, "popularity"))).alias("popularity"),
        R.text(R.field(rec, "category")).alias("category"),
        "date",
        (order if order is not None else
         F.struct(F.lit(1).alias("tier"), *[c.alias(f"k{i}") for i, c in enumerate(layout.arrival_order())]))
        .alias("_order"))


def _store_order() -> Column:
    """Sorts before every feed record."""
    return F.struct(F.lit(0).alias("tier"), F.lit(None).cast("date").alias("k0"), F.lit(None).cast("int").alias("k1"),
                    F.lit(None).cast("int").alias("k2"), F.lit(None).cast("string").alias("k3"),
                    F.lit(None).cast("int").alias("k4"))


def product_snapshot(store: DataFrame, products: DataFrame, clock: Column | None = None) -> DataFrame:
    """The product snapshot: the stored rows, each replaced by the last valid record of its SKU."""
    clock = clock if clock is not None else F.current_timestamp()
    valid = valid_product_rows(products).withColumn("updated_at", clock).drop("date")
    base = store.select(*PRODUCT_STORE_COLUMNS).withColumn("_order", _store_order())
    both = base.unionByName(valid.select(*PRODUCT_STORE_COLUMNS, "_order"))
    return _latest(both, ["sku"], F.col("_order"), PRODUCT_STORE_COLUMNS[1:])


def customer_rows(customers: DataFrame, clock: Column | None = None, order: Column | None = None) -> DataFrame:
    """Customer records with a truthy id as store rows (errors kept, masks dropped),
    with their arrival order (or ``order``)."""
    clock = clock if clock is not None else F.current_timestamp()
    rec = F.col("rec")
    errors = V.customer_errors(rec)
    extras = F.map_filter(rec, lambda k, v: ~k.isin(*V.CUSTOMER_FIELDS))
    return (customers.where(F.col("is_object") & R.truthy(R.field(rec, "id")))
            .select(R.text(R.field(rec, "id")).alias("id"),
                    R.text(R.field(rec, "first_name")).alias("first_name"),
                    R.text(R.field(rec, "last_name")).alias("last_name"),
                    R.text(R.field(rec, "email")).alias("email"),
                    clock.alias("updated_at"),
                    F.lit(None).cast("boolean").alias("_anonymized"),
                    F.lit(None).cast("timestamp").alias("_anonymized_at"),
                    F.when(F.size(errors) > 0, errors).alias("_errors"),
                    F.when(F.size(extras) > 0, F.to_json(extras)).alias("_extras"),
                    "date", "source_path", "line_no",
                    (order if order is not None else
                     F.struct(F.lit(1).alias("tier"),
                              *[c.alias(f"k{i}") for i, c in enumerate(layout.arrival_order())]))
                    .alias("_order")))


def normalize_customer_store(store: DataFrame) -> DataFrame:
    """A stored customer table with every store column present."""
    cols = []
    for c in CUSTOMER_STORE_COLUMNS:
        if c in store.columns:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast("string").alias(c))
    return store.select(*cols)


def latest_customers(customers: DataFrame) -> DataFrame:
    """The last received record of each customer id, valid or not."""
    rows = customer_rows(customers)
    return _latest(rows, ["id"], F.col("_order"), ["source_path", "line_no", "first_name", "last_name", "email"])


def upsert_customers(store: DataFrame, customers: DataFrame, clock: Column | None = None) -> DataFrame:
    """Insert new ids and wholly replace existing ones with the last record of each id."""
    base = normalize_customer_store(store).withColumn("_order", _store_order())
    feed = customer_rows(customers, clock).select(*CUSTOMER_STORE_COLUMNS, "_order")
    return _latest(base.unionByName(feed), ["id"], F.col("_order"), CUSTOMER_STORE_COLUMNS[1:])


def customer_versions(store: DataFrame, customers: DataFrame) -> DataFrame:
    """Every version of every customer with a validity interval.

    Version 0 is the stored row; feed records follow in arrival order.  Lines
    are numbered within their file first (a file is already one task), then
    offset by the counts of the id's earlier files, so even an id present in
    a third of all records is never sorted in one task.
    """
    rows = customer_rows(customers).withColumns({"hour": F.col("_order.k1"), "hour_len": F.col("_order.k2")})
    file_key = ["id", "date", "hour", "hour_len", "source_path"]
    in_file = rows.withColumn(
        "_n", F.row_number().over(Window.partitionBy(*file_key).orderBy("line_no")))
    per_file = rows.groupBy(*file_key).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("id").orderBy("date", "hour", "hour_len", "source_path")
    offsets = per_file.withColumn("_off", F.sum("_c").over(w) - F.col("_c"))
    numbered = (in_file.join(offsets.drop("_c"), file_key)
                .select("id", (F.col("_off") + F.col("_n")).cast("int").alias("version"),
                        F.col("date").alias("valid_from"), "first_name", "last_name", "email",
                        "source_path", "line_no"))
    base = store.select("id", F.lit(0).alias("version"), F.lit(None).cast("date").alias("valid_from"),
                        "first_name", "last_name", "email", F.lit(None).cast("string").alias("source_path"),
                        F.lit(None).cast("int").alias("line_no"))
    allv = base.unionByName(numbered)
    # The next version's date, from per-(id, date) first version numbers: a
    # small table (ids x days), so this window is never skewed by repeats.
    starts = numbered.groupBy("id", "valid_from").agg(F.min("version").alias("first_v"),
                                                      F.max("version").alias("last_v"))
    nxt = starts.withColumn("next_from", F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from")))
    first_dates = starts.groupBy("id").agg(F.min("valid_from").alias("first_from"))
    joined = allv.join(nxt.select("id", "valid_from", "last_v", "next_from"), ["id", "valid_from"], "left") \
        .join(first_dates, "id", "left")
    valid_to = (F.when(F.col("version") == 0, F.col("first_from"))
                .when(F.col("version") < F.col("last_v"), F.col("valid_from"))
                .otherwise(F.col("next_from")))
    return joined.select("id", "version", "valid_from", valid_to.alias("valid_to"), "first_name", "last_name",
                         "email", "source_path", "line_no")
