"""Daily runs from landing folders: equal to a backfill over the same lines, also after a stop."""

from __future__ import annotations

import gzip
from collections import defaultdict

import pytest

from feedkeeper.plans import jobs as J
from feedkeeper.plans import queries as Q
from feedkeeper.plans.landing import LandingRuns
from feedkeeper.sources import landing
from feedkeeper.sources.tables import Tables
from tests import brute as B

START, STOP, END = "2026-03-02", "2026-03-05", "2026-03-12"
FEEDS = ["customer_feed", "product_feed", "txn_feed", "erasure_feed"]


class Feeds(Tables):
    """The tables up to a date, without the files of hour 13."""

    def feed(self, name):
        return super().feed(name).where(f"feed_date <= '{END}' AND feed_hour <> '13'")


@pytest.fixture(scope="module")
def landed(small, tmp_path_factory):
    """The feeds as gzip files; those of hour 13 are cut in half."""
    root = tmp_path_factory.mktemp("landing")
    files = defaultdict(list)
    for name in FEEDS:
        for row in B.table(small, name):
            if row["feed_date"] <= END:
                files[row["source_path"]].append((row["line_no"], row["line"]))
    for path, lines in files.items():
        target = root / path.lstrip("/")
        target.parent.mkdir(parents=True, exist_ok=True)
        data = gzip.compress("".join(f"{line}\n" for _, line in sorted(lines)).encode())
        target.write_bytes(data[:len(data) // 2] if "/hour=13/" in path else data)
    return root


def test_runs_equal_a_backfill_and_resume_after_a_stop(spark, small, landed, tmp_path):
    t = Feeds(spark, small)

    def series():
        return LandingRuns(spark, f"{landed}/landing/*", f"{tmp_path}/runs", t.customer_store, t.product_store)

    series().run(START, STOP)
    runs = series()
    files = runs.run(START, END).collect()
    assert [s["date"] for s in runs.journal.states()] == [f"2026-03-{d:02d}" for d in range(2, 13)]
    assert len({f["source_path"] for f in files}) == len(files)
    assert {f["status"] for f in files if f["hour"] == 13} == {"skipped"}
    assert all(f["processed"] is None and f["records_anonymized"] is None for f in files if f["status"] == "skipped")

    got = defaultdict(lambda: [0, 0, 0, 0])
    for f in files:
        if f["status"] == "processed":
            for i, c in enumerate(("processed", "valid", "invalid", "records_anonymized")):
                got[f["dataset"], f["date"], f["hour"]][i] += f[c] or 0
    want = {(r["dataset"], r["date"], r["hour"]): [r["processed"], r["valid"], r["invalid"], 0]
            for r in J.S.partition_stats([Q.validated_customers(t), Q.validated_products(t), Q.validated_transactions(t)]).collect()}
    history = J.history_for(t, START, END)
    for r in history.erasure_stats().collect():
        want["erasure-requests", r["date"], r["hour"]] = [r["processed"], r["successful"], r["failed"], r["records_anonymized"]]
    assert got == want and sum(w[3] for w in want.values()) > 0

    fields = ["id", "first_name", "last_name", "email", "_errors", "_anonymized"]
    stores = [{tuple(map(str, r)) for r in store.select(fields).collect()} for store in (runs.customer_store(), history.final_store())]
    assert stores[0] == stores[1] and len(stores[0]) == runs.customer_store().count()
    products = [{tuple(map(str, r)) for r in p.select("sku", "name", "price", "category").collect()} for p in (runs.product_store(), Q.product_snapshot(spark, small))]
    assert {p[0] for p in products[0]} <= {p[0] for p in products[1]}
    clean = runs.records("clean", "customers", "id string, email string")
    assert clean.count() == sum(w[1] for k, w in want.items() if k[0] == "customers")


def test_series_without_files_only_commits_its_dates(spark, small, tmp_path):
    t = Tables(spark, small)
    runs = LandingRuns(spark, f"{tmp_path}/none/*", f"{tmp_path}/runs", t.customer_store, t.product_store)
    assert runs.run("2026-03-02", "2026-03-03").isEmpty()
    assert runs.journal.last()["date"] == "2026-03-03"
    assert runs.customer_store().count() == t.customer_store.count()


def test_damaged_archives_are_told_from_whole_ones():
    text = b"one\n\ntwo\r\n" + b"x" * 3_000_000
    whole = gzip.compress(text)
    assert list(landing.lines(whole)) == [b"one", b"", b"two\r", b"x" * 3_000_000]
    assert list(landing.lines(gzip.compress(b"a\n") + gzip.compress(b"b"))) == [b"a", b"b"]
    assert list(landing.lines(gzip.compress(b""))) == []
    assert landing.readable(whole) and landing.readable(gzip.compress(b""))
    for bad in (b"", b"text", whole[:-1], whole[:20], whole[:-6] + b"\0" * 6, whole[:500] + b"z" + whole[501:]):
        assert not landing.readable(bad)
