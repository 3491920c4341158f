"""Structured Streaming jobs that keep trips, grids, scores and per-tag state current as transactions are posted.

:mod:`tripcast.streaming.trips` appends each micro-batch to a committed
version log; :mod:`tripcast.streaming.refreshed` recomputes, after each
batch, only the keys of derived views that the batch touched.
"""
