"""feedkeeper: data-quality and privacy jobs for hourly retail feeds, on Spark.

The library reads raw customer, product, transaction and erasure-request feeds
(one row per physical NDJSON line), validates and quarantines records, flattens
transaction shapes, checks totals against the day's catalogue prices, keeps
versioned customer and product stores, masks erased customers and reports
per-partition and daily statistics.  Batch runs, backfills and Structured
Streaming share the same DataFrame transformations.
"""

__version__ = "0.1.0"
