"""Transactions, line by line, against plain Python: shapes, prices of the day, costs and errors."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import pytest

from feedkeeper.operators.costs import validate_mixed
from feedkeeper.functions.records import parse_record
from feedkeeper.plans import queries as Q
from pyspark.sql import functions as F
from tests import brute as B


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def sales(folder):
    """(row, record) of every line."""
    return [(r, B.record(r["line"])) for r in B.table(folder, "txn_feed")]


@pytest.fixture(scope="module")
def prices(folder, sales):
    return B.prices_by_day(B.table(folder, "product_feed"), B.table(folder, "product_store"), {r["feed_date"] for r, _ in sales})


def value(v):
    """Numbers compare as decimals, everything else as text."""
    number = B.amount(v)
    return B.as_text(v) if number is None else number.normalize()


def rows(df, *numbers):
    return Counter(tuple(value(v) if c in numbers else v for c, v in zip(df.columns, r)) for r in df.collect())


def place(row):
    return row["source_path"], row["line_no"]


def test_shapes_become_five_fields(spark, folder, sales):
    wanted = Counter()
    for row, rec in sales:
        if rec is not None:
            fields = B.normalized(rec)
            canonical, items = all(f in rec for f in B.FIELDS), B.items_of(rec)[1]
            count = None if fields is None else 1 if canonical or not items else len(items)
            wanted[(*place(row), fields is not None, *map(value, fields or [None] * 5), count)] += 1
    assert rows(Q.normalize_transactions(spark, folder), *B.FIELDS) == wanted


def test_ids_and_first_items(spark, folder, sales):
    objects = [(row, rec) for row, rec in sales if rec is not None]
    ids = Counter((*place(row), value(B.transaction_id(rec)[0]), B.transaction_id(rec)[1]) for row, rec in objects)
    assert rows(Q.resolve_transaction_id(spark, folder), "transaction_id") == ids
    customers = Counter((*place(row), value(B.customer_id(rec))) for row, rec in objects)
    assert rows(Q.resolve_customer_id(spark, folder), "customer_id") == customers
    nested = Counter((*place(row), B.items_of(rec)[0], *map(value, B.first_item(B.items_of(rec)[1]))) for row, rec in objects if B.items_of(rec)[1])
    assert rows(Q.first_line_item(spark, folder), *B.FIELDS) == nested
    flat = Counter((*place(row), *map(value, B.flat(rec))) for row, rec in objects if "sku" in rec and not B.items_of(rec)[1])
    assert rows(Q.flat_defaults(spark, folder), *B.FIELDS) == flat


def test_every_line_gets_its_errors(spark, folder, sales, prices):
    def errors(row, rec):
        if rec is None:
            return ["Invalid JSON"]
        fields = B.normalized(rec)
        return ["Could not normalize transaction structure"] if fields is None else B.transaction_errors(fields, prices[row["feed_date"]])

    wanted = Counter((*place(row), tuple(errors(row, rec))) for row, rec in sales)
    got = Counter((r[0], r[1], tuple(r[2])) for r in Q.validate_transactions(spark, folder).collect())
    assert got == wanted
    assert len({e.split(" ")[0] for _, _, found in wanted for e in found}) >= 3


def test_costs_and_unknown_products(spark, folder, sales, prices):
    found, costs, orphans, cent = Counter(), Counter(), Counter(), Decimal("1e-12")
    for row, rec in sales:
        fields = rec and B.in_hours(row) and B.normalized(rec)
        if not fields or fields[2] is None:
            continue
        day, sku = prices[row["feed_date"]], B.as_text(fields[2])
        found[(*place(row), sku, sku in day, value(day.get(sku)))] += 1
        if None in fields:
            continue
        if sku not in day:
            orphans[(*place(row), B.as_text(fields[0]), sku)] += 1
            continue
        message = B.cost_error(day[sku], *fields[3:])
        bad = bool(message) and message.startswith("Invalid")
        amounts = [None, None] if bad else [(B.amount(day[sku]) * B.amount(fields[3])).quantize(cent), B.amount(fields[4]).quantize(cent)]
        costs[(*place(row), sku, *amounts, "bad_format" if bad else "mismatch" if message else "ok", message)] += 1
    assert rows(Q.lookup_products_by_sku(spark, folder), "price") == found
    assert rows(Q.reconcile_costs(spark, folder)) == costs
    assert rows(Q.orphan_skus(spark, folder)) == orphans


def test_rules_follow_the_record_type(spark, folder, prices):
    wanted = Counter()
    for kind, name, rule in [("customer", "customer_feed", B.customer_errors), ("product", "product_feed", B.product_errors), ("erasure", "erasure_feed", B.erasure_errors)]:
        wanted.update((kind, *place(r), tuple(rule(r["line"]))) for r in B.table(folder, name))
    for r in B.table(folder, "txn_feed"):
        rec = B.record(r["line"])
        errors = ["Invalid JSON"] if rec is None else B.transaction_errors([rec.get(f) for f in B.FIELDS], prices[r["feed_date"]])
        wanted["transaction", *place(r), tuple(errors)] += 1
    assert Counter((r[0], r[1], r[2], tuple(r[3])) for r in Q.validate_mixed(spark, folder).collect()) == wanted


def test_an_unknown_record_type_is_named(spark):
    lines = spark.createDataFrame([("refund", "{}"), (None, "{}"), ("refund", "no JSON"), ("transaction", "{}")], "record_type string, line string")
    parsed = lines.withColumns({"rec": parse_record(F.col("line")), "date": F.lit("2026-03-02").cast("date")}).withColumn("is_object", F.col("rec").isNotNull())
    no_prices = spark.createDataFrame([], "date date, sku string, found boolean, price string, category string")
    errors = {(r["record_type"], r["line"]): r["_errors"] for r in validate_mixed(parsed, no_prices).collect()}
    assert errors["refund", "{}"] == ["Unknown record type: refund"] and errors[None, "{}"] == ["Unknown record type: null"]
    assert errors["refund", "no JSON"] == ["Invalid JSON"]
    assert errors["transaction", "{}"] == [f"Missing required field: {f}" for f in B.FIELDS]
