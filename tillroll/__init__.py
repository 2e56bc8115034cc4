"""tillroll: weekly retail sales analytics on Spark.

The library cleans a raw store-by-week sales feed without dropping bad rows,
models it as a star schema (a point-in-time store dimension, a trading
calendar and a weekly sales fact) and derives analytical marts, reporting
extracts, audits and data-quality checks from it. Every step is a
``DataFrame -> DataFrame`` function, so Catalyst sees one plan per job.

Layout:

* ``functions`` - column expressions (lenient parsing, dates, keys, rounding).
* ``operators`` - reusable table operators (store-series windows, the
  point-in-time join, latest-row reduction, top-k, distributed ranking,
  data-quality checks).
* ``sources`` - reading the input tables and writing tables and extracts.
* ``plans`` - the retail jobs: staging, warehouse, marts, extracts, audits,
  dashboard figures, side feeds and delivery handling.
* ``streaming`` - the same staging and marts kept current from a stream of
  delivery files.
* ``jobs`` - one function per job taking ``(spark, tables_dir)``.
"""

__all__ = ["jobs"]
