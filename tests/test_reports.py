"""Reports against plain Python over the validated records."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from feedkeeper.plans import jobs as J
from feedkeeper.plans import queries as Q
from feedkeeper.sources.tables import Tables
from tests import brute as B


def arrival(r):
    return r["date"], r["hour"], r["hour_len"], r["source_path"], r["line_no"]


@pytest.fixture(scope="module")
def transactions(spark, medium):
    """Transaction lines with their errors and category."""
    return [r.asDict() for r in Q.validated_transactions(Tables(spark, medium)).drop("rec").collect()]


def test_backlog_equals_a_search_through_later_records(spark, medium, transactions):
    records = defaultdict(list)
    t = Tables(spark, medium)
    for dataset, rows, key in (("customers", Q.validated_customers(t), "id"), ("products", Q.validated_products(t), "sku")):
        for r in rows.drop("rec").collect():
            value = (B.as_object(r["line"]) or {}).get(key)
            records[dataset].append((arrival(r), B.as_text(value) if value else None, r["_errors"]))
    records["transactions"] = [(arrival(r), r["transaction_id"] or None, r["_errors"]) for r in transactions]
    want = {}
    for dataset, rows in records.items():
        good = defaultdict(list)
        for at, key, errors in sorted(rows, key=lambda r: r[0]):
            if not errors and key is not None:
                good[key].append(at)
        for at, key, errors in rows:
            if errors:
                want[at[3], at[4]] = dataset, key, tuple(errors), next((g[0] for g in good[key] if g > at), None)
    got = {(r["source_path"], r["line_no"]): (r["dataset"], r["record_key"], tuple(r["_errors"]), r["resolved_on"]) for r in Q.quarantine_backlog(spark, medium).collect()}
    assert got == want and Counter(x[3] is None for x in want.values())[False] > 5


def test_sales_equal_plain_sums(spark, medium, transactions):
    last = {}
    for r in sorted(transactions, key=arrival):
        if not r["_errors"]:
            last[r["transaction_id"]] = r
    want = defaultdict(lambda: [0, set(), Decimal(0), Decimal(0)])

    def number(text):
        try:
            return Decimal(text) if Decimal(text).is_finite() else Decimal(0)
        except InvalidOperation:
            return Decimal(0)

    for r in last.values():
        group = want[r["date"], r["category"]]
        group[0] += 1
        group[1].add(r["customer_id"])
        group[2] += number(r["quantity"])
        group[3] += number(r["total_cost"])
    got = {(r["date"], r["category"]): (r["transactions"], r["customers"], r["quantity"], r["revenue"]) for r in Q.daily_sales(spark, medium).collect()}
    assert got == {k: (n, len(c), q, v.quantize(Decimal("0.01"), ROUND_HALF_UP)) for k, (n, c, q, v) in want.items()}
    assert any(category for _, category in got)


def test_audit_log_names_what_the_outcomes_count(spark, medium):
    t = Tables(spark, medium)
    log = Q.erasure_audit_log(spark, medium).collect()
    per_line = Counter((r["source_path"], r["line_no"]) for r in log)
    counted = {(r["source_path"], r["line_no"]): r["records_anonymized"] for r in J.history_for(t, *Q._span(t)).outcomes().collect()}
    assert per_line == {k: n for k, n in counted.items() if n}
    masked_before = {r["id"] for r in B.table(medium, "customer_store") if r["_anonymized"]}
    first = {}
    for r in sorted(log, key=lambda r: (r["run_date"], r["source_path"], r["line_no"])):
        first.setdefault(r["id"], r)
    sent = {(B.as_object(x["line"]) or {}).get("id") for x in B.table(medium, "customer_feed")}
    assert all(r["already_masked"] == (i in masked_before) for i, r in first.items() if i not in sent)


def test_backlog_validates_the_feeds_once(spark, small):
    assert not [f for f in Q.quarantine_backlog(spark, small).inputFiles() if "_feed.parquet" in f]
