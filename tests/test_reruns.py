"""What a rerun leaves behind: replaced partitions, the other hours' statistics, and warnings."""

from __future__ import annotations

import json

from feedkeeper.plans import jobs as J
from feedkeeper.plans import queries as Q
from feedkeeper.sources.tables import Tables

# Invented customers: one complete, one without an email.
GOOD = json.dumps({"id": "c1", "first_name": "A", "last_name": "B", "email": "a@example.com"})
BAD = json.dumps({"id": "c2", "first_name": "A", "last_name": "B"})


def feed(spark, lines):
    rows = [(f"/landing/region-001/date=2026-03-02/hour={h}/customers.json.gz", "2026-03-02", h, i, x) for i, (h, x) in enumerate(lines)]
    return spark.createDataFrame(rows, "source_path string, feed_date string, feed_hour string, line_no int, line string")


def test_a_rerun_replaces_partitions_that_end_up_empty(spark, small, tmp_path):
    store = Tables(spark, small).customer_store
    out = J.Outputs(spark, str(tmp_path))

    def left():
        clean = J.read_clean(spark, out, "customers", "id string")
        bad = J.read_quarantine(spark, out, "customers")
        return sorted((r["hour"], r["id"]) for r in clean.collect()), sorted((r["hour"], r["_errors"][0]) for r in bad.collect())

    missing = "Missing required field: email"
    J.process_customers(spark, feed(spark, [("03", GOOD), ("03", BAD), ("04", GOOD)]), store, out)
    assert left() == ([(3, "c1"), (4, "c1")], [(3, missing)])
    J.process_customers(spark, feed(spark, [("03", GOOD), ("04", BAD)]), store, out)
    assert left() == ([(3, "c1")], [(4, missing)])


def test_an_hour_run_keeps_the_other_hours_statistics(spark, small, tmp_path):
    store = Tables(spark, small).customer_store
    out = J.Outputs(spark, str(tmp_path))
    lines = feed(spark, [("03", GOOD), ("19", GOOD), ("19", BAD)])
    for hour in (3, 19):
        J.process_customers(spark, lines, store, out, hour=hour)
    stats = spark.read.schema(f"{J.STATS_SCHEMA}, date date").json(out.stats("customers")).collect()
    assert sorted((r["hour"], r["valid"], r["invalid"]) for r in stats) == [(3, 1, 0), (19, 1, 1)]


def test_warnings_name_the_orphans(spark, small, tmp_path):
    t = Tables(spark, small)
    out = J.Outputs(spark, str(tmp_path))
    J.process_transactions(spark, t.txn_feed, t.product_feed, t.product_store, t.customer_store, t.customer_feed, out)
    for name, query in (("unknown_customers", Q.orphan_customers), ("unknown_skus", Q.orphan_skus)):
        written = {(r["source_path"], r["line_no"]) for r in spark.read.json(out.warnings(name)).collect()}
        assert written == {(r["source_path"], r["line_no"]) for r in query(spark, small).collect()} != set()


def test_an_hour_run_writes_the_masked_store_of_all_days(spark, small, tmp_path):
    t = Tables(spark, small)
    start, _ = Q._span(t)
    date, hour = Q.DEFAULT_HOURLY_RUN
    out = J.Outputs(spark, str(tmp_path))
    rollup = J.run_hour(spark, t, out, start, date, hour).collect()
    rows = {r["id"]: r for r in out.customers.read().collect()}
    earlier = J._prepared(t.customer_feed, start, J._day_before(date), None)
    ids = {r[0] for r in earlier.selectExpr("try_variant_get(parse_json(line), '$.id', 'string') id").where("id is not null").collect()}
    assert ids and ids <= set(rows)
    assert sum(bool(r["_anonymized"]) for r in rows.values()) >= sum(r["anonymized_records"] for r in rollup)
    assert any(r["_anonymized"] for r in rows.values())


def test_a_day_run_warns_of_orphans(spark, small, tmp_path):
    t = Tables(spark, small)
    start, end = Q._span(t)
    out = J.Outputs(spark, str(tmp_path))
    J.run_days(spark, t, out, start, end)
    for name, query in (("unknown_customers", Q.orphan_customers), ("unknown_skus", Q.orphan_skus)):
        written = {(r["source_path"], r["line_no"]) for r in spark.read.json(out.warnings(name)).collect()}
        assert written == {(r["source_path"], r["line_no"]) for r in query(spark, small).collect()} != set()


def test_partitions_without_rows_get_no_folder_and_gone_hours_no_count(spark, small, tmp_path):
    store = Tables(spark, small).customer_store
    out = J.Outputs(spark, str(tmp_path))
    J.process_customers(spark, feed(spark, [("03", GOOD), ("04", BAD)]), store, out)
    folders = {kind: {p.name for p in (tmp_path / kind / "customers").glob("date=*/hour=*")} for kind in ("clean", "quarantine")}
    assert folders == {"clean": {"hour=03"}, "quarantine": {"hour=04"}}
    J.process_customers(spark, feed(spark, [("04", BAD)]), store, out)
    stats = spark.read.schema(f"{J.STATS_SCHEMA}, date date").json(out.stats("customers")).collect()
    assert [(r["hour"], r["processed"]) for r in stats] == [(4, 1)]


def test_masking_reaches_the_written_records(spark, small, tmp_path):
    out = J.Outputs(spark, str(tmp_path))
    other = GOOD.replace("c1", "c3").replace("a@", "other@")
    J.process_customers(spark, feed(spark, [("03", GOOD), ("03", other), ("04", BAD), ("05", other)]), Tables(spark, small).customer_store, out)

    def files():
        return {p for kind in ("clean", "quarantine") for p in (tmp_path / kind).glob("*/date=*/hour=*/*.gz")}

    before = files()
    J.mask_outputs(spark, out, spark.createDataFrame([("c1",), ("c2",)], "id string"))
    clean = J.read_clean(spark, out, "customers", "id string, first_name string, email string").collect()
    assert sorted((r["id"], r["hour"], r["first_name"]) for r in clean) == [("c1", 3, "ANONYMIZED"), ("c3", 3, "A"), ("c3", 5, "A")]
    assert "a@example.com" not in {r["email"] for r in clean}
    text = spark.read.text(out.quarantine("customers")).first()[0]
    assert json.loads(text)["last_name"] == "ANONYMIZED" and json.loads(text)["_errors"]
    assert {p.parent.name for p in before & files()} == {"hour=05"}


def test_only_lines_that_cannot_be_normalised_keep_their_record(spark, small):
    lines = J.normalized_lines(Tables(spark, small).prepared("txn_feed"))
    assert lines.where("normalized AND (rec IS NOT NULL OR line IS NOT NULL)").count() == 0
    assert lines.where("NOT normalized AND rec IS NULL AND line IS NULL").count() == 0
    assert lines.where("NOT normalized").count() > 0
