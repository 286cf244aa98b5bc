"""Daily runs straight from landing folders, each going on from the state that the last one committed.

What needs no state — reading, validating and routing the records of all dates that are
due — is done in one pass, which writes a folder for each date. Then the dates are
committed one after the other. A date's changed customers and products are layers on the
stores, so they take effect when the commit names their folders; only the previous day's
erasure requests need work, on the customers that they may name. A stopped series
resumes after its last committed date.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.functions import layout
from feedkeeper.functions.pseudonym import pseudonymous_email
from feedkeeper.operators import costs as C
from feedkeeper.operators import dimensions as D
from feedkeeper.operators import erasure as E
from feedkeeper.operators import validation as V
from feedkeeper.plans import jobs as J
from feedkeeper.sinks.files import exists
from feedkeeper.sinks.journal import Journal, Layers
from feedkeeper.sources import feeds, landing

ERASURE = "erasure-requests"
FILE_COUNTS = ("source_path string, dataset string, date date, hour int, status string, processed bigint, valid bigint, invalid bigint")
#: Layers on a store before they are folded into a new base. Until then, older layers keep what requests have masked.
FOLD_AFTER = 14


def days(start: str, end: str) -> list[str]:
    """The dates from ``start`` to ``end``, both included."""
    first, last = map(dt.date.fromisoformat, (start, end))
    return [(first + dt.timedelta(days=n)).isoformat() for n in range((last - first).days + 1)]


def shifted(date: str, by: int) -> str:
    return (dt.date.fromisoformat(date) + dt.timedelta(days=by)).isoformat()


class LandingRuns:
    """A series of daily runs over the landing roots that ``roots`` (a path pattern) matches.

    ``root`` holds the series' journal, stores and outputs. The stores start as the given
    ones when nothing is committed yet.
    """

    def __init__(self, spark: SparkSession, roots: str, root: str, customer_store: DataFrame, product_store: DataFrame):
        self.spark, self.roots, self.root = spark, roots, root.rstrip("/")
        self.journal = Journal(spark, f"{self.root}/journal")
        self.customers = Layers(spark, f"{self.root}/customers", "id", "_run")
        self.products = Layers(spark, f"{self.root}/products", "sku", "_run")
        self.first = customer_store, product_store

    def run(self, start: str, end: str) -> DataFrame:
        """Run every date from ``start`` to ``end`` that comes after the last committed one; returns ``files()``."""
        state = self.journal.last() or self._begin()
        first = max(start, shifted(state["date"], 1)) if "date" in state else start
        if first <= end:
            prepared = self.prepare(first, end, state)
            for date in days(first, end):
                state = self.commit(date, prepared, state)
        return self.files()

    def _begin(self) -> dict:
        customers, products = self.first
        base = f"{self.root}/first-{uuid.uuid4().hex[:12]}"
        before = F.lit("").alias("_run")
        return {"customers": [self.customers.write(D.normalize_customer_store(customers).select("*", before), f"{base}/customers")],
                "products": [self.products.write(products.select(*D.PRODUCT_STORE_COLUMNS, before), f"{base}/products")]}

    # ------------------------------------------------------------- what the committed runs left

    def _outputs(self, name: str, schema: str) -> DataFrame:
        """The rows of one output of all committed dates."""
        folders = [f"{s['prepared']}/{name}/run={s['date']}" for s in self.journal.states()]
        found = [f for f in folders if exists(self.spark, f)]
        return self.spark.read.schema(schema).json(found) if found else self.spark.createDataFrame([], schema)

    def files(self) -> DataFrame:
        """Every file that a committed run opened: its status and counts, null if it was skipped."""
        files = self._outputs("files", FILE_COUNTS)
        masked = self._outputs("masked", "source_path string, masked bigint")
        requests = F.when((F.col("dataset") == ERASURE) & (F.col("status") == "processed"), F.coalesce("masked", F.lit(0)))
        return files.join(masked, "source_path", "left").withColumn("records_anonymized", requests).drop("masked")

    def records(self, output: str, dataset: str, fields: str) -> DataFrame:
        """The ``clean`` or ``quarantine`` records of all committed dates, with date and hour."""
        folders = [f"{s['prepared']}/records/run={s['date']}/output={output}/dataset={dataset}" for s in self.journal.states()]
        found = [self.spark.read.schema(f"{fields}, date date, hour int").json(f) for f in folders if exists(self.spark, f)]
        whole = self.spark.createDataFrame([], f"{fields}, date date, hour int")
        for part in found:
            whole = whole.unionByName(part)
        return whole

    def customer_store(self) -> DataFrame:
        return self.customers.read(self.journal.last()["customers"]).drop("_run")

    def product_store(self) -> DataFrame:
        return self.products.read(self.journal.last()["products"]).drop("_run")

    # ------------------------------------------------------------- one pass over all dates

    def prepare(self, start: str, end: str, state: dict) -> str:
        """Validate and route the records of all dates; returns the folder, which has a part for each run date."""
        root = f"{self.root}/prepared/{start}-{uuid.uuid4().hex[:12]}"
        patterns = (landing.find_files(self.spark, self.roots, days(start, end), layout.FEED_DATASETS)
                    + landing.find_files(self.spark, self.roots, days(shifted(start, -1), shifted(end, -1)), [ERASURE]))
        held = feeds.prepare(landing.read_files(self.spark, patterns)).persist(StorageLevel.MEMORY_AND_DISK)
        lines = held.where(F.col("line_no") > 0)
        customers, products, transactions, requests = (lines.where(F.col("dataset") == d) for d in layout.DATASETS)
        dates = self.spark.createDataFrame([(d,) for d in days(start, end)], "date string").select(F.col("date").cast("date"))
        priced = C.transaction_errors(J.normalized_lines(transactions), C.priced_days(dates, D.daily_product_dim(products), self.products.read(state["products"]), products))
        requests = V.validate_erasure_requests(requests)
        record, quarantined, run = F.to_json("rec"), J.quarantine_value(), F.col("date").cast("string")

        def routed(validated: DataFrame, clean: Column, bad: Column) -> DataFrame:
            good = F.size("_errors") == 0
            return validated.select("source_path", "dataset", "date", "hour", good.alias("good"), F.when(good, clean).otherwise(bad).alias("value"))

        rows = (routed(V.validate_customers(customers), record, quarantined)
                .unionByName(routed(V.validate_products(products), record, quarantined))
                .unionByName(routed(priced, J.transaction_clean_value(), J.transaction_quarantine_value()))
                .persist(StorageLevel.MEMORY_AND_DISK))
        place = ["run", "output", "dataset", "date", "hour"]
        (rows.select("value", run.alias("run"), F.when(F.col("good"), "clean").otherwise("quarantine").alias("output"), "dataset", "date", "hour")
         .hint("rebalance", *map(F.col, place)).write.partitionBy(*place).option("compression", "gzip").text(f"{root}/records"))

        counts = (rows.select("source_path", "good").union(requests.select("source_path", F.size("_errors") == 0))
                  .groupBy("source_path").agg(F.count("*").alias("processed"), F.count_if("good").alias("valid")))
        due = F.when(F.col("dataset") == ERASURE, F.date_add("date", 1)).otherwise(F.col("date")).cast("string")

        def count(value: Column) -> Column:
            return F.when(F.col("readable"), F.coalesce(value, F.lit(0)))

        self._write(held.where(F.col("line_no") == 0).join(counts, "source_path", "left").select(
            "source_path", "dataset", "date", "hour", F.when(F.col("readable"), "processed").otherwise("skipped").alias("status"),
            count(F.col("processed")).alias("processed"), count(F.col("valid")).alias("valid"),
            count(F.col("processed") - F.col("valid")).alias("invalid"), due.alias("run")), f"{root}/files", "json")
        for name, changed, key, columns in (("customers", D.customer_rows(customers), "id", D.CUSTOMER_STORE_COLUMNS),
                                            ("products", D.valid_product_rows(products).withColumn("updated_at", F.current_timestamp()), "sku", D.PRODUCT_STORE_COLUMNS)):
            last = D._latest(changed, ["date", key], F.col("_order"), columns[1:])
            self._write(last.select(*columns, run.alias("_run"), run.alias("run")), f"{root}/{name}", "parquet")
        keyed = E.request_rows(requests)
        self._write(keyed.select("*", F.col("effective_date").cast("string").alias("run")), f"{root}/requests", "parquet")
        rows.unpersist()
        held.unpersist()
        return root

    @staticmethod
    def _write(rows: DataFrame, path: str, kind: str) -> None:
        rows.hint("rebalance", F.col("run")).write.partitionBy("run").format(kind).save(path)

    # ------------------------------------------------------------- one date

    def commit(self, date: str, prepared: str, state: dict) -> dict:
        """Apply the requests due on ``date`` to the store with that day's customers, and commit the date; returns the new state."""
        new = {"date": date, "prepared": prepared} | {name: state[name] + self._part(prepared, name, date) for name in ("customers", "products")}
        for path in self._part(prepared, "requests", date):
            new["customers"].append(self._mask(date, self.spark.read.parquet(path), new["customers"], prepared))
        for name, layers in (("customers", self.customers), ("products", self.products)):
            if len(new[name]) > FOLD_AFTER:
                new[name] = [layers.fold(new[name])]
        self.journal.commit(new)
        for name, layers in (("customers", self.customers), ("products", self.products)):
            layers.drop([path for path in state[name] if path not in new[name]])
        return new

    def _part(self, prepared: str, name: str, date: str) -> list[str]:
        """The folder of a date's rows, if it has any."""
        path = f"{prepared}/{name}/run={date}"
        if not exists(self.spark, path):
            return []
        getattr(self, name, self.customers).made.append(path)
        return [path]

    def _mask(self, date: str, requests: DataFrame, paths: list[str], prepared: str) -> str:
        """Write a layer of the customers that the requests mask, and how many each file's requests masked."""
        stored = self.customers.rows(paths)

        def keys(identifier: Column, *emails: Column) -> Column:
            return F.explode(F.array(F.concat(F.lit("id "), identifier), *[F.concat(F.lit("email "), e) for e in emails])).alias("key")

        asked = requests.select(keys(F.col("req_id"), F.col("req_email")))
        named = stored.select("id", keys(F.col("id"), F.col("email"), pseudonymous_email(F.col("id")))).join(asked, "key", "left_semi").select("id")
        versions = E.store_versions(self.customers.latest(stored.join(named, "id", "left_semi"))).persist()
        pairs = E.counted_pairs(versions, requests).persist()
        masked = E.final_store(versions.join(pairs.where("counts"), "id", "left_semi"), pairs).withColumn("_run", F.lit(f"{date} masked"))
        path = self.customers.write(masked, f"{prepared}/masks/run={date}")
        per_file = pairs.where("counts").groupBy("source_path").agg(F.count("*").alias("masked"))
        per_file.write.json(f"{prepared}/masked/run={date}")
        pairs.unpersist()
        versions.unpersist()
        return path
