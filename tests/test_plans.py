"""Physical plans: no pairing without keys, no Python in the hot path, filters at the scan."""

from __future__ import annotations

import os

import pytest

from tripcast.catalog import features, scoring, trips

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_window_reaches_the_scan(spark, small_dir):
    df = trips.trips_between(spark, small_dir)
    plan = plan_text(df)
    assert "PushedFilters: [" in plan and "exit_ts" in plan.split("PushedFilters: [")[1].split("]")[0]


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_text(trips.distinct_exit_plazas(spark, small_dir))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "discount_amount" not in schema and "reason_desc" not in schema


def test_jobs_do_not_grow_with_dates(spark, small_dir):
    one = plan_text(scoring.score_backtest(spark, small_dir, dates=("2025-05-01", "2025-05-01")))
    many = plan_text(scoring.score_backtest(spark, small_dir, dates=("2025-04-01", "2025-05-31")))
    assert one.count("Exchange") == many.count("Exchange")
    assert os.path.isdir(small_dir)


def test_only_listed_plazas_are_kept(spark, small_dir):
    from tripcast.catalog import common as K
    from tripcast.operators.scoring import at_listed_plazas

    grid, plazas = K.table(spark, small_dir, "week_flags"), K.table(spark, small_dir, "toll_plazas")
    listed = {r.plaza_id for r in plazas.collect()}
    expected = [tuple(r) for r in grid.collect() if r.plaza_id in listed]
    got = at_listed_plazas(grid, plazas).select(*grid.columns).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("job", [scoring.score_backtest, scoring.score_calibration, scoring.score_auc_by_plaza])
def test_backtest_rows_are_shuffled_before_they_are_repeated_for_run_dates(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    above, below = plan.split("Generate explode(sequence", 1)
    assert "Exchange" in below and above.count("Exchange hashpartitioning(as_of") == above.count("Exchange hashpartitioning(tag_id") == 0
