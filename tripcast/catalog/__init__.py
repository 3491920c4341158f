"""Runnable jobs with their standard parameters.

Each function here takes ``(spark, tables_dir)``, where ``tables_dir`` is a
folder of ``<table>.parquet`` tables (``toll_txns``, ``qualified_trips``,
``week_flags``, ``tag_history_stats``, ``plaza_discount_flags``,
``toll_plazas``), reads what it needs under declared schemas, and returns the
job's result as a DataFrame. Keyword arguments override the standard run
parameters (plaza, performance window, history start, run date).

Jobs that write (collections, CSV, partitioned tables) write below
``spark.checkpoint.dir``, which on a cluster names a shared folder; each call
writes a fresh folder and never removes anything. Jobs whose plan reads the
trips or the labelled cohort in several branches also write that
intermediate there once (:func:`tripcast.catalog.common.staged_trips`,
:func:`tripcast.catalog.common.stage`) and read it back, so the delivery is
deduplicated once per run and the lineage is cut.

Beside the jobs, ``sql/<job>.sql`` states in DuckDB SQL what a job returns
for its standard parameters, over the same tables registered as views by
name; the tests compare the two.
"""
