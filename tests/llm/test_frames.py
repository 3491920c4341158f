"""Helpers shared by the text operators."""

import pytest

from tripcast.llm import frames


@pytest.mark.parametrize("few", [1000, 10])
def test_group_values_reach_every_row_and_copies_are_never_broadcast(spark, monkeypatch, few):
    monkeypatch.setattr(frames, "FEW_GROUPS", few)
    rows = spark.range(3000).selectExpr("id", "id % 150 as part")
    groups = spark.range(100).selectExpr("id as part", "id * 2 as value")
    joined = frames.with_group_values(rows, groups, "part", "id", "left")
    assert {(r.id, r.value) for r in joined.collect()} == {(i, i % 150 * 2 if i % 150 < 100 else None) for i in range(3000)}
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert ("BroadcastHashJoin" in plan) == (few == 1000)
    assert not ("BroadcastHashJoin" in plan and "spread_over" in plan)
