"""Tests for the purchase version history (SCD Type 2). All data is synthetic."""

import pytest

from reachline.plans.versions import (
    VALID_FROM,
    get_purchases_as_of,
    purchase_versions,
    refresh_versions,
)
from reachline.schemas import AMOUNT, PURCHASE_ID
from reachline.sources.store import Table
from tests.compare import assert_tables_equal, to_sorted_rows
from tests.stops import stopping_before
from tests.tables import at, make_df


def day(day_of_month):
    return at(f"2024-01-{day_of_month:02d} 10:00")


def make_purchase_loads(spark, *records):
    rows = [
        (key, None, None, amount, None, None, day(load_day))
        for key, amount, load_day in records
    ]
    return make_df(spark, "purchases", rows)


def get_validity_intervals(versions):
    return to_sorted_rows(
        versions.select(PURCHASE_ID, "version_number", VALID_FROM, "valid_to", AMOUNT)
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/history", VALID_FROM, PURCHASE_ID)


def test_versions_are_created_only_for_changes_including_reverts(spark):
    records = [
        ("a", None, 1),
        ("a", None, 2),
        ("a", None, 3),
        ("a", 5.0, 3),
        ("a", None, 4),
    ]
    versions = purchase_versions(
        make_purchase_loads(spark, *records, *records, (None, 1.0, 1))
    )
    assert get_validity_intervals(versions) == [
        ("a", 1, day(1), day(3), None),
        ("a", 2, day(3), day(4), 5.0),
        ("a", 3, day(4), None, None),
    ]
    assert to_sorted_rows(get_purchases_as_of(versions, day(3)).select(AMOUNT)) == [
        (5.0,)
    ]


def test_refresh_with_split_and_late_loads_matches_full_rebuild(spark, table):
    initial_records = [("a", 1.0, 1), ("a", 1.0, 3), ("b", 2.0, 1), ("b", 1.0, 4)]
    rest_of_last_load = ("b", 2.0, 4)
    out_of_order = ("a", 9.0, 2)
    records = [*initial_records, rest_of_last_load, out_of_order]
    for num_loaded in (0, 4, 5, 6):
        refresh_versions(table, make_purchase_loads(spark, *records[:num_loaded]))
        assert_tables_equal(
            table.read(),
            purchase_versions(make_purchase_loads(spark, *records[:num_loaded])),
        )
    assert [row[:2] for row in get_validity_intervals(table.read())] == [
        ("a", 1),
        ("a", 2),
        ("a", 3),
        ("b", 1),
    ]


def test_refresh_resumes_after_interruption_and_is_idempotent(spark, table):
    records = [("a", 1.0, 1), ("b", 1.0, 1), ("a", 2.0, 2)]
    refresh_versions(table, make_purchase_loads(spark, *records[:2]))
    with stopping_before(table.name):
        refresh_versions(table, make_purchase_loads(spark, *records))
    for _ in range(2):
        refresh_versions(table, make_purchase_loads(spark, *records))
    assert table.version == 2
    inserted = table.changes_since(1).where("sign = 1")
    assert get_validity_intervals(inserted) == [
        ("a", 1, day(1), day(2), 1.0),
        ("a", 2, day(2), None, 2.0),
    ]
