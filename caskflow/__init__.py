"""caskflow: retail analytics for a bottled-goods retailer on Spark.

Raw extracts (sales, purchases, price list, stock snapshots and vendor invoices)
flow through a bronze (raw), silver (clean) and gold (aggregated) layer. Every
operator is a deterministic ``DataFrame -> DataFrame`` transformation built from
Spark's own expressions, so Catalyst can prune, push down and plan it.

Modules:

* ``caskflow.functions``  column-level helpers (rounding, dates, size rules, names)
* ``caskflow.sources``    reading extracts and CSV exports, the lake layout, writers
* ``caskflow.operators``  cleaning, costing, marts, reports, sketches, analytics
* ``caskflow.plans``      multi-step jobs: layer refreshes, exports, incremental marts
* ``caskflow.streaming``  Structured Streaming versions of the sales and purchase jobs
* ``caskflow.jobs``       one ``(spark, source_dir) -> DataFrame`` function per report
"""

__version__ = "0.1.0"
