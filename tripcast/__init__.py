"""tripcast: toll-trip pass scoring as composable Spark DataFrame jobs.

From a table of toll transactions the library labels vehicle tags as active
or lapsed for a plaza and performance window, builds point-in-time features
(seven-day travel flags, recency, frequency, daily-pass and discount use),
assembles labelled training rows and scores how likely each tag is to pass
each plaza on a given day.

Layout:

* :mod:`tripcast.schema` - declared schemas of every table.
* :mod:`tripcast.functions` - column expressions (tags, dates, model terms).
* :mod:`tripcast.sources` - parquet, JDBC, document-collection and CSV I/O.
* :mod:`tripcast.operators` - DataFrame-to-DataFrame building blocks.
* :mod:`tripcast.plans` - end-to-end jobs, ingest, backfills, model fitting.
* :mod:`tripcast.streaming` - Structured Streaming versions of the ingest and grids.
* :mod:`tripcast.catalog` - runnable jobs with their standard parameters.
"""

__version__ = "0.1.0"
