"""Day pricing where some days have no product rows, against plain Python."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from feedkeeper.plans import queries as Q
from feedkeeper.sources.tables import Tables
from tests import brute as B


def test_days_without_products_use_the_snapshot(spark, small, tmp_path):
    for name in ["txn_feed", "product_feed", "product_store"]:
        table = pq.read_table(f"{small}/{name}.parquet")
        if name == "product_feed":
            table = table.filter(pa.array([d not in ("2026-03-03", "2026-03-10", "2026-03-29") for d in table["feed_date"].to_pylist()]))
        pq.write_table(table, tmp_path / f"{name}.parquet")
    folder = str(tmp_path)
    dates = {r["feed_date"] for r in B.table(folder, "txn_feed")}
    wanted = B.prices_by_day(B.table(folder, "product_feed"), B.table(folder, "product_store"), dates)
    got = {(str(r["date"]), r["sku"]): B.amount(r["price"]) for r in Q.day_prices(Tables(spark, folder)).collect() if str(r["date"]) in dates}
    assert got == {(date, sku): B.amount(price) for date, day in wanted.items() for sku, price in day.items()}
