"""Landing-folder layout: ``<root>/date=YYYY-MM-DD/hour=H/<dataset>.json.gz``.

Hours arrive spelled ``7`` or ``07`` (both are hour 7) and, rarely, as a
stray non-numeric folder, which is skipped.  Arrival order of records is
date, hour, length of the hour spelling (``01`` after ``1``), file, line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATASETS = ("customers", "products", "transactions", "erasure-requests")
FEED_DATASETS = ("customers", "products", "transactions")


def hour_value(feed_hour: Column) -> Column:
    """The hour folder as an integer 0-23, NULL for anything else."""
    h = feed_hour.try_cast("int")
    return F.when(feed_hour.rlike(r"^[0-9]+$") & h.between(0, 23), h)


def date_value(feed_date: Column) -> Column:
    return F.try_to_date(feed_date, "yyyy-MM-dd")


def dataset_name(source_path: Column) -> Column:
    """The dataset file name without ``.json.gz``: customers, products, ..."""
    return F.regexp_extract(source_path, r"([^/\\]+)\.json\.gz$", 1)


def landing_root(source_path: Column) -> Column:
    """The path up to, not including, the first ``/date=``."""
    return F.regexp_extract(source_path, r"^(.*?)/date=", 1)


def arrival_order(date_col: str = "date", hour_col: str = "hour") -> list[Column]:
    """Sort keys giving arrival order; ``hour_len`` puts ``01`` after ``1``."""
    return [F.col(date_col), F.col(hour_col), F.col("hour_len"), F.col("source_path"), F.col("line_no")]


def arrival_struct(date_col: str = "date", hour_col: str = "hour") -> Column:
    """Arrival order as one comparable struct, for max_by / min_by."""
    return F.struct(*[c.alias(f"k{i}") for i, c in enumerate(arrival_order(date_col, hour_col))])


def path_date_hour(path: Column) -> tuple[Column, Column]:
    """Date and hour from the first ``date=`` and ``hour=`` path segments.

    Backslashes count as separators.  If either segment is missing both are
    NULL; a value that is not a date, or not an hour 0-23, is NULL.
    """
    p = F.translate(path, "\\", "/")
    seg_date = F.regexp_extract(p, r"(?:^|/)date=([^/]*)", 1)
    seg_hour = F.regexp_extract(p, r"(?:^|/)hour=([^/]*)", 1)
    both = p.rlike(r"(^|/)date=") & p.rlike(r"(^|/)hour=")
    return (F.when(both, date_value(seg_date)), F.when(both, hour_value(seg_hour)))
