"""Feed scans and validation rules against plain-Python versions of the rules."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from feedkeeper.plans import queries as Q
from tests import brute as B


def _hour(h):
    return int(h) if h.isdigit() and 0 <= int(h) <= 23 else None


def test_scan_ndjson_keeps_every_line(spark, small):
    rows = B.table(small, "txn_feed")
    got = {(r["source_path"], r["line_no"]): r["is_object"] for r in Q.scan_ndjson(spark, small).collect()}
    assert len(got) == len({(r["source_path"], r["line_no"]) for r in rows})
    assert got == {(r["source_path"], r["line_no"]): B.as_object(r["line"]) is not None for r in rows}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_validate_customers(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    want = Counter((r["source_path"], r["line_no"], tuple(B.customer_errors(r["line"])))
                   for r in B.table(folder, "customer_feed"))
    got = Counter((r["source_path"], r["line_no"], tuple(r["_errors"]))
                  for r in Q.validate_customers(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_validate_products(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    want = Counter((r["source_path"], r["line_no"], tuple(B.product_errors(r["line"])))
                   for r in B.table(folder, "product_feed"))
    got = Counter((r["source_path"], r["line_no"], tuple(r["_errors"]))
                  for r in Q.validate_products(spark, folder).collect())
    assert got == want


def test_partition_stats_processed(spark, small):
    want = Counter()
    for name, ds in [("customer_feed", "customers"), ("product_feed", "products"), ("txn_feed", "transactions")]:
        for r in B.table(small, name):
            h = _hour(r["feed_hour"])
            if h is not None:
                want[(ds, r["feed_date"], h)] += 1
    got = {(r["dataset"], r["date"].isoformat(), r["hour"]): r for r in Q.partition_stats(spark, small).collect()}
    assert {k: v["processed"] for k, v in got.items()} == dict(want)
    for r in got.values():
        assert r["valid"] + r["invalid"] == r["processed"]
