"""Keyed stores and pseudonyms against plain-Python versions."""

from __future__ import annotations

import hashlib
import os

import pytest

from feedkeeper.plans import queries as Q
from tests import brute as B


def _hour(h):
    return int(h) if h.isdigit() and 0 <= int(h) <= 23 else None


def test_pseudonymous_email(spark, small):
    got = {r["id"]: r["pseudonym"] for r in Q.pseudonymous_email(spark, small).collect()}
    want = {r["id"]: "anon_" + hashlib.sha256(r["id"].encode("utf-8")).hexdigest()[:8] + "@example.com"
            for r in B.table(small, "customer_store")}
    assert got == want


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_latest_customers_last_arrival_wins(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    lines = []
    for r in B.table(folder, "customer_feed"):
        h = _hour(r["feed_hour"])
        obj = B.as_object(r["line"])
        if h is None or obj is None or not obj.get("id"):
            continue
        lines.append(((r["feed_date"], h, len(r["feed_hour"]), r["source_path"], r["line_no"]), obj, r))
    want = {}
    for _, obj, r in sorted(lines, key=lambda x: x[0]):
        want[B.as_text(obj["id"])] = (r["source_path"], r["line_no"], B.as_text(obj.get("first_name")),
                                      B.as_text(obj.get("last_name")), B.as_text(obj.get("email")))
    got = {r["id"]: (r["source_path"], r["line_no"], r["first_name"], r["last_name"], r["email"])
           for r in Q.latest_customers(spark, folder).collect()}
    assert got == want


def test_upsert_keeps_one_row_per_id(spark, small):
    rows = Q.upsert_customers(spark, small).collect()
    ids = [r["id"] for r in rows]
    assert len(ids) == len(set(ids))
    assert {r["id"] for r in B.table(small, "customer_store")} <= set(ids)
