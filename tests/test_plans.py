"""Plan shape: pruned scans, no Python in the hot paths, the expected exchanges."""

from __future__ import annotations

import pytest

from logscope.plans import provinces, tallies, visits


@pytest.fixture
def no_aqe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_province_counts_read_one_column_and_stay_in_the_jvm(no_aqe, sf001):
    plan = _plan(provinces.visits_by_province(no_aqe, sf001))
    assert "ReadSchema: struct<line:string>" in plan
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan and "NestedLoop" not in plan and "Cartesian" not in plan


def test_large_rules_never_broadcast_and_reduce_first(no_aqe, sf001):
    plan = _plan(provinces.visits_by_province_large_rules(no_aqe, sf001))
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
    assert plan.count("HashAggregate") >= 4


def test_id_range_filter_reaches_the_scan(no_aqe, sf001):
    plan = _plan(tallies.read_tallies_by_id_range(no_aqe, sf001))
    assert "PushedFilters: [IsNotNull(id), GreaterThanOrEqual(id,6), LessThanOrEqual(id,10)]" in plan


def test_top_pages_limit_groups_on_both_sides_of_the_shuffle(no_aqe, sf001):
    plan = _plan(visits.top_pages_per_subject(no_aqe, sf001))
    assert plan.count("WindowGroupLimit") == 2
    assert "Python" not in plan
