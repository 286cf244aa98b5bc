"""Exact amounts of any size against Python's decimals."""

from __future__ import annotations

import time
from decimal import Decimal, localcontext

from pyspark.sql import functions as F

from feedkeeper.functions import amounts as A

NUMBERS = ["0", "-0.00", "1", "2", "-3", "19.99", " 39.98 ", "0.005", "99.94999999999999", "1e15", "1.5E+20", "-2.5e-7", ".5", "7.",
           "123456789012345678901234567890.123456789", "-99999999999999999999999999999999999999999", "0.00000000000000000000000000001",
           "999999999", "999999.999999", "1000000000000000000", "1e-30", "00012.50", "100.00", "-0.50", "0.0", "-20.10", "5\n", "-0"]
NOT_NUMBERS = [None, "", "x", "NaN", "Infinity", "1e400", "1,5", "0x10", "1" * 2000]


def exact(text: str | None) -> Decimal | None:
    return Decimal(text.strip()) if text in NUMBERS else None


def test_products_and_differences_equal_python(spark):
    texts = [*NUMBERS, *NOT_NUMBERS]
    pairs = spark.createDataFrame([(a, b) for a in texts for b in texts], "a string, b string")
    done = pairs.select("a", "b", A.times(F.col("a"), F.col("b")).alias("product"), A.plain(F.col("a")).alias("x"), A.plain(F.col("b")).alias("y"))
    with localcontext() as context:
        context.prec = 400
        for r in done.withColumn("near", A.near(F.col("x"), F.col("y"))).collect():
            a, b = exact(r["a"]), exact(r["b"])
            assert (r["x"] is None) == (a is None), r
            if a is None or b is None:
                assert r["product"] is None and r["near"] is None, r
                continue
            assert Decimal(r["x"]) == a and Decimal(r["product"]) == a * b, r
            assert "e" not in r["product"].lower() and not (("." in r["product"]) and r["product"].endswith("0")), r
            assert r["near"] == (abs(a - b) <= Decimal("0.01")), r


def test_one_hundredth_is_near_and_a_little_more_is_not(spark):
    big = "1" + "0" * 40
    cases = [(big, big + ".01", True), (big, big + ".010000000000000000001", False), ("-0.005", "0.005", True), ("-0.005", "0.0050000000000000000001", False),
             ("-" + big, big, False), (big + ".99", "1" + "0" * 39 + "1", True)]
    rows = spark.createDataFrame(cases, "x string, y string, wanted boolean").withColumn("near", A.near(F.col("x"), F.col("y"))).collect()
    assert [r["near"] for r in rows] == [c[2] for c in cases]


def test_money_has_two_places_at_least(spark):
    rows = spark.createDataFrame([("50",), ("59.9",), ("59.97",), ("0.125",), (None,)], "n string").select(A.money(F.col("n")).alias("m")).collect()
    assert [r["m"] for r in rows] == ["50.00", "59.90", "59.97", "0.125", None]


def test_ordinary_amounts_take_a_fraction_of_the_time_of_unusual_ones(spark):
    def seconds(text) -> float:
        for _ in range(2):  # the first run compiles
            start = time.perf_counter()
            spark.range(0, 400_000, 1, 4).select(text.alias("n")).select(A.plain(F.col("n")).alias("n")).agg(F.max("n")).collect()
        return time.perf_counter() - start

    number = (F.col("id") / 100).cast("decimal(18,2)").cast("string")
    assert 2 * seconds(number) < seconds(F.concat(number, F.lit("e0")))
