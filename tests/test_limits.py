"""Strict JSON, large stream offsets, odd date folders and snapshots after a failed write."""

from __future__ import annotations

from pyspark.sql import functions as F
from feedkeeper.functions import records as R
from feedkeeper.functions.records import parse_record
from feedkeeper.operators.costs import cost_check
from feedkeeper.sinks.files import Snapshots


def test_only_strict_json_objects_parse(spark):
    lines = ['{"id": "a"}', "{'id': 'a'}", '{"id": NaN}', '{"id": Infinity}', "[1]", "null", ""]
    rows = spark.createDataFrame([(x,) for x in lines], "line string")
    parsed = rows.select("line", parse_record(F.col("line")).isNotNull().alias("ok")).collect()
    assert [r["line"] for r in parsed if r["ok"]] == lines[:1]


def test_a_failed_snapshot_write_does_not_block_the_next(spark, tmp_path):
    store = Snapshots(spark, str(tmp_path))
    store.write(spark.range(3), "id")
    (tmp_path / "version=000002").mkdir()  # a write that never committed
    store.write(spark.range(5), "id")
    assert store.versions() == [1, 3]
    assert store.read().count() == 5


def test_costs_are_exact_for_large_and_long_numbers(spark):
    cases = [
        ("2", "12345678901", "24691357802", "ok"),
        ("3.14159265358979", "3", "9.42477796076937", "ok"),
        ("0.00000000000001", "10000000000000", "0.11", "ok"),
        ("0.00000000000001", "10000000000000", "0.1100000000001", "mismatch"),
        ("1e-7", "0", "0", "ok"),
        ("-1.5", "2", "-3", "ok"),
        ("1e15", "1e15", "1e30", "ok"),
        ("1e15", "1e15", "2e30", "mismatch"),
        ("x", "1", "1", "bad_format"),
        (None, "1", "1", "bad_format"),
    ]
    rows = cost_check(spark.createDataFrame(cases, "price string, quantity string, total_cost string, wanted string")).collect()
    assert [r["status"] for r in rows] == [c[3] for c in cases]
    assert rows[3]["message"] == "Total cost 0.1100000000001 does not match expected cost 0.10"
    assert all(r["message"] for r in rows if r["status"] != "ok")


def test_text_and_truth_of_every_json_type(spark):
    cases = {"null": (None, False), '""': ("", False), '"0"': ("0", True), '"false"': ("false", True), "0": ("0", False), "-0.0": ("0.0", False),
             "2.0": ("2.0", True), "1e2": ("100.0", True), "7": ("7", True), "2.50": ("2.5", True), "true": ("true", True), "false": ("false", False),
             "[]": ("[]", False), "[1]": ("[1]", True), "{}": ("{}", False), '{"b":1}': ('{"b":1}', True)}
    rows = spark.createDataFrame([(v, f'{{"a":{v}}}') for v in cases], "v string, line string").withColumn("rec", parse_record(F.col("line")))
    value = R.field(F.col("rec"), "a")
    assert {r["v"]: (r["text"], r["truth"]) for r in rows.select("v", R.text(value).alias("text"), R.truthy(value).alias("truth")).collect()} == cases
