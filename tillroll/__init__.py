"""Retail sales and shopper-lifecycle analytics on Spark.

The package turns raw order feeds of two online sales channels into enriched
member sales tables and period sales reports.  Everything is expressed with the
DataFrame API so Catalyst plans the joins, pushes filters into the Parquet
scans and keeps the work inside whole-stage code generation.

Layout:

* ``sources``    table schemas, readers and table writers
* ``functions``  column expressions: period labels, price tiers, life stages
* ``operators``  DataFrame-to-DataFrame steps: sales filters, lookups, ranks
* ``plans``      the queries, each a function of ``(spark, data_dir)``
* ``streaming``  incremental versions of selected queries
"""

from tillroll.settings import STANDARD, ReportSettings

__all__ = ["STANDARD", "ReportSettings"]
