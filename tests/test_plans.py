"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from reachline.catalog import jobs
from reachline.plans.mart import build_mart_from_raw
from reachline.plans.runs import build_log_history
from reachline.plans.timeline import corrected_events, original_events
from reachline.sources.raw import RawTables

FORBIDDEN_PLAN_NODES = [
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "Exchange SinglePartition",
]


@pytest.fixture
def plan(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("corrected", [False, True])
def test_mart_has_no_range_join(spark, plan, small_dir, corrected):
    raw = RawTables(spark, small_dir)
    classify = corrected_events if corrected else original_events
    events_plan = plan(classify(build_log_history(raw.radius_log)))
    mart_plan = plan(build_mart_from_raw(raw, corrected))
    assert not [
        node for node in FORBIDDEN_PLAN_NODES if node in events_plan + mart_plan
    ]
    assert "Join" not in events_plan


@pytest.mark.parametrize(
    "name",
    ["purchases_with_radius", "open_orders_at_radius_change", "reduction_event_study"],
)
def test_purchases_are_not_joined_to_events(spark, plan, small_dir, name):
    plan_text = plan(jobs()[name](spark, small_dir))
    assert not [node for node in [*FORBIDDEN_PLAN_NODES, "Join"] if node in plan_text]


def test_episodes_use_one_shuffle_for_deduplication_and_one_for_all_windows(
    spark, plan, small_dir
):
    plan_text = plan(jobs()["reduction_episodes"](spark, small_dir))
    assert plan_text.count("Exchange") == 2
    assert re.search(r"WindowGroupLimit .* Partial", plan_text)


def test_time_filters_are_pushed_down_to_scan(spark, plan, small_dir):
    plan_text = plan(jobs()["default_timeline_as_of"](spark, small_dir))
    assert (
        "LessThan(event_started_timestamp" in plan_text
        and "LessThanOrEqual(loaded_at" in plan_text
    )
