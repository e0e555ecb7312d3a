"""tradeflow: Spark jobs for exchange trade feeds.

The package lands raw trade-history responses from exchange APIs, maps each
exchange's record format onto one five-column trade table, removes the repeats
that overlapping polls leave behind, archives trades as Parquet snapshots and
computes price and volume statistics per exchange and side, per run, hour or
day. The same column expressions serve batch jobs and Structured Streaming.

Layout:

* ``functions``  column expressions (time, numeric and JSON helpers)
* ``sources``    readers for landing tables, landed JSON and HTTP endpoints
* ``operators``  DataFrame -> DataFrame transformations and reports
* ``sinks``      Parquet snapshots, JDBC tables and the hourly serving table
* ``streaming``  Structured Streaming jobs and their batch replay
* ``plans``      composite jobs wiring the above together
* ``jobs``       one entry point per job, taking ``(spark, tables_dir)``
"""

__all__ = ["jobs"]
