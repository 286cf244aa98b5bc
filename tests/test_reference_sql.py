"""Queries with a plain SQL statement of their result, compared on whole tables."""

from __future__ import annotations

import os

import pytest

from feedkeeper.functions import pseudonym as P
from feedkeeper.operators import erasure as E
from feedkeeper.plans import queries as Q
from feedkeeper.sources import feeds
from tests.helpers import assert_same, duck

FEEDS = ["customer_feed", "product_feed", "txn_feed", "erasure_feed"]

CASES = [
    (Q.scan_partitions, feeds.SCAN_PARTITIONS_SQL, ["txn_feed"]),
    (Q.feed_inventory, feeds.FEED_INVENTORY_SQL, FEEDS),
    (Q.hour_spelling_conflicts, feeds.HOUR_SPELLING_CONFLICTS_SQL, FEEDS),
    (Q.due_erasure_requests, E.DUE_ERASURE_REQUESTS_SQL, ["erasure_feed"]),
    (Q.pseudonymous_email, P.PSEUDONYMOUS_EMAIL_SQL, ["customer_store"]),
]


@pytest.mark.parametrize("query,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder_name, query, sql, tables):
    folder = os.path.join(data_root, folder_name)
    assert_same(query(spark, folder), duck(folder, sql, tables))
