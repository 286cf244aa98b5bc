"""Reading landing folders of gzip NDJSON files line by line."""

from __future__ import annotations

import gzip

from feedkeeper.sources.feeds import read_landing


def _write(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_every_physical_line_is_numbered_in_file_order(spark, tmp_path):
    # Made-up feed files: objects, a blank line, broken JSON, and both spellings of hour 0.
    files = {
        "date=2026-03-02/hour=0/customers.json.gz": ['{"id": "C1"}', "", '{"id": "C2"', "null"],
        "date=2026-03-02/hour=00/customers.json.gz": ['{"id": "C3"}'],
        "date=2026-03-03/hour=tmp/customers.json.gz": ["[1, 2]", '{"id": "C4"}'],
        "date=2026-03-03/hour=7/products.json.gz": ['{"sku": "S1"}'],
    }
    big = [f'{{"id": "B{i}"}}' for i in range(5000)]
    files["date=2026-03-03/hour=8/customers.json.gz"] = big
    for rel, lines in files.items():
        _write(tmp_path / "region-000" / rel, lines)
    got = read_landing(spark, str(tmp_path), "customers").collect()
    want = {(rel, i + 1, line) for rel, lines in files.items() if "customers" in rel
            for i, line in enumerate(lines)}
    seen = {(r["source_path"].split("region-000/", 1)[1], r["line_no"], r["line"]) for r in got}
    assert seen == want
    hours = {r["feed_hour"] for r in got}
    assert hours == {"0", "00", "tmp", "8"}
