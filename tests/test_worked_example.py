"""Check the warehouse tables against hand-calculated results for a synthetic dataset.

Area A is the typical case, B tests the 24-hour threshold and C has a single event.
"""

import pytest

from reachline.functions.clock import HOUR
from reachline.plans import jobs
from reachline.schemas import (
    AREA_ID,
    AREA_HOUR_ID,
    DEFAULT_RADIUS,
    EVENT_TIME,
    PERIOD_START,
)
from tests.tables import at, make_periods, write_tables

LOADED_AT = at("2024-02-01")
# Input (area, radius, start), then expected (default radius, duration, reduction flag) under the original rules.
EVENTS = [
    ("A", 5000, "2024-01-01 00:00:00", 5000, 60, 0),
    ("A", 5000, "2024-01-02 00:00:00", 5000, 85, 0),
    ("A", 3000, "2024-01-03 10:10:00", 5000, 5, 1),
    ("A", 5000, "2024-01-03 12:30:00", 5000, 413, 0),
    ("A", 2000, "2024-01-10 10:05:00", 5000, 0, 1),
    ("A", 5000, "2024-01-10 10:20:00", 5000, 94, 0),
    ("A", 4000, "2024-01-12 00:00:00", None, None, None),
    ("B", 4000, "2023-10-01 00:00:00", None, 60, None),
    ("B", 3000, "2023-10-02 00:00:59", 3000, 60, 0),
    ("B", 2000, "2023-10-03 00:01:00", 3000, 2, 1),
    ("B", 3000, "2023-10-03 01:01:00", None, None, None),
    ("C", 1000, "2023-10-01 00:00:00", None, None, None),
]
PURCHASES = [
    ("p1", "A", "2024-01-03 10:15", 10.0),
    ("p2", "A", "2024-01-03 10:45", 20.0),
    ("p3", "A", "2024-01-03 11:00", 5.0),
    ("p4", "A", "2024-01-10 10:10", 50.0),
    ("p5", "A", "2024-01-10 11:30", None),
    ("p6", "Z", "2024-01-03 10:20", 99.0),
]
HOURS = [
    at("2023-12-31 23:00"),
    *[at("2024-01-03 10:00") + n * HOUR for n in range(4)],
    at("2024-01-10 10:00"),
    at("2024-01-10 11:00"),
    at("2024-01-12 00:00"),
]
NO_PRIOR_WEEK = (None,) * 4


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("example"),
        radius_log=[
            (area, radius, at(time), LOADED_AT) for area, radius, time, *_ in EVENTS
        ],
        purchases=[
            (p, at(t), None, euros, 1000, a, LOADED_AT) for p, a, t, euros in PURCHASES
        ],
        hourly_periods=make_periods(HOURS),
    )


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def test_default_radius_requires_more_than_1440_minute_boundaries(spark, example):
    timeline = jobs.default_radius_timeline(spark, example).where(f"{AREA_ID} != 'A'")
    assert set(collect_tuples(timeline)) == {
        ("B", None, at("2023-10-01 00:00:00"), at("2023-10-02 00:00:59")),
        ("B", 3000, at("2023-10-02 00:00:59"), at("2023-10-03 00:01:00")),
        ("B", 3000, at("2023-10-03 00:01:00"), at("2023-10-03 01:01:00")),
        ("B", 3000, at("2023-10-03 01:01:00"), None),
        ("B", 3000, None, at("2023-11-03 01:01:00")),
        ("C", None, at("2023-10-01 00:00:00"), None),
        ("C", None, None, at("2023-11-01 00:00:00")),
    }


def test_reduction_events_include_logged_and_frontfill_rows(spark, example):
    events = jobs.reduction_events(spark, example).orderBy(AREA_ID, EVENT_TIME)
    logged_events = events.where("is_frontfill = 'FALSE'")
    assert collect_tuples(
        logged_events.select(DEFAULT_RADIUS, "event_duration", "is_radius_reduction")
    ) == [event[3:] for event in EVENTS]
    assert collect_tuples(
        events.where("is_frontfill = 'TRUE'").drop("is_frontfill")
    ) == [
        ("A", 5000, at("2024-01-12 00:00"), at("2024-02-10 10:20"), 0, 0),
        ("B", 3000, at("2023-10-03 01:01"), at("2023-11-03 00:01"), 0, 0),
        ("C", None, None, at("2023-11-01 00:00"), 0, 0),
    ]


def test_mart_with_original_rules(spark, example):
    mart = jobs.hourly_financial_impact(spark, example).orderBy(PERIOD_START)
    assert collect_tuples(mart.drop(AREA_HOUR_ID, PERIOD_START)) == [
        (None, None, 0, 0, 0, None, *NO_PRIOR_WEEK),
        ("A", 5000, 35, 3, 15, 3, *NO_PRIOR_WEEK),
        ("A", 5000, 5, 1, 5, 1, *NO_PRIOR_WEEK),
        ("A", 5000, 0, 0, 5, 1, *NO_PRIOR_WEEK),
        ("A", 5000, 0, 0, 0, 0, *NO_PRIOR_WEEK),
        ("A", 5000, 50, 1, 0, 0, 15, -2, -15, -3),
        ("A", 5000, 0, 1, 0, 0, -5, 0, -5, -1),
        ("A", 5000, 0, 0, 0, 0, *NO_PRIOR_WEEK),
    ]


def test_mart_with_corrected_rules(spark, example):
    mart = jobs.hourly_financial_impact_corrected(spark, example).orderBy(PERIOD_START)
    assert collect_tuples(mart.drop(AREA_HOUR_ID, PERIOD_START, DEFAULT_RADIUS)) == [
        (None, 0, 0, 0, None, *NO_PRIOR_WEEK),
        ("A", 30, 2, 50 / 60, 1, *NO_PRIOR_WEEK),
        ("A", 5, 1, 1, 1, *NO_PRIOR_WEEK),
        ("A", 0, 0, 30 / 60, 1, *NO_PRIOR_WEEK),
        ("A", 0, 0, 0, 0, *NO_PRIOR_WEEK),
        ("A", 50, 1, 15 / 60, 1, 20, -1, -35 / 60, 0),
        ("A", 0, 1, 0, 0, -5, 0, -1, -1),
        ("A", 0, 0, 1, 1, *NO_PRIOR_WEEK),
    ]
