"""Traffic and journey jobs against plain versions. All trips are made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
import statistics
from collections import Counter, defaultdict

import pytest

from tripcast.catalog import monitoring
from tripcast.operators import calibration

START = dt.datetime(2025, 3, 1)


def slow_alarms(days, counts):
    out, learned, up, down = [], [], 0.0, 0.0
    for day, n in zip(days, counts, strict=True):
        if len(learned) < 14:
            learned.append(n)
            continue
        mean, spread = statistics.mean(learned), max(1.0, statistics.stdev(learned))
        z = (n - mean) / spread
        up, down = max(0, up + z - 0.5), max(0, down - z - 0.5)
        if max(up, down) > 5:
            out.append((day, "up" if up > 5 else "down", n, pytest.approx(mean)))
            learned, up, down = [], 0.0, 0.0
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_rollup_estimates_stay_close(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    seen = defaultdict(set)
    trips = Counter()
    for r in monitoring.K.trips(spark, tables).select("tag_id", "trip_date", "exit_plaza_id").collect():
        day = r.trip_date
        for period, start in (("day", day), ("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1))):
            for plaza in {r.exit_plaza_id, "all"} - {None}:
                seen[period, start, plaza].add(r.tag_id)
                trips[period, start, plaza] += 1
    out = {(r.period, r.period_start, r.plaza_id): r for r in monitoring.traffic_rollup(spark, tables).collect()}
    assert {k: r.trips for k, r in out.items()} == trips
    off = [abs(r.approx_tags / len(seen[k]) - 1) for k, r in out.items()]
    assert max(off) <= 0.15 and sum(x <= 0.05 for x in off) >= 0.95 * len(off)
    assert all(1 <= r.approx_tags <= r.trips for r in out.values())


def test_a_saved_mapping_is_used_again(spark, tmp_path):
    examples = spark.createDataFrame([(0.1, 0), (0.2, 1), (0.3, 0), (0.9, 1), (None, 1)], "probability double, passed int")
    until = dt.date(2025, 4, 30)
    mapping = calibration.saved_mapping(spark, str(tmp_path / "m"), until, lambda: examples)
    again = calibration.saved_mapping(spark, str(tmp_path / "m"), until, lambda: pytest.fail("fitted twice"))
    assert sorted(map(tuple, mapping.collect())) == sorted(map(tuple, again.collect()))
    scores = spark.createDataFrame([(x,) for x in (0.05, 0.1, 0.25, 0.5, 0.95, 1.0, None)], "probability double")
    got = {r.probability: r.calibrated for r in calibration.calibrate(scores, again).collect()}
    assert got == {0.05: 0.0, 0.1: 0.0, 0.25: 0.5, 0.5: 0.5, 0.95: 1.0, 1.0: 1.0, None: None}
    none = calibration.fit_mapping(spark, examples.limit(0))
    assert [r.calibrated for r in calibration.calibrate(scores, none).collect()] == [None] * 7
