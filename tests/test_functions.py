from datetime import date

import pytest
from pyspark.sql.functions import expr, lit

from reachline.functions import clock
from reachline.functions.clock import HOUR, timestamp_literal
from reachline.functions.keys import normalize_id, surrogate_key
from reachline.functions.money import cents
from tests.tables import at


@pytest.fixture
def value(spark):
    return lambda column: spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(
    ("time", "rounded"),
    [
        ("2024-01-01 10:29:59.999999", "2024-01-01 10:00"),
        ("2024-01-01 10:30:00", "2024-01-01 11:00"),
        ("2024-12-31 23:30:00", "2025-01-01 00:00"),
        ("2024-03-31 02:45:00", "2024-03-31 03:00"),
        ("1969-12-31 22:10:00", "1969-12-31 22:00"),
    ],
)
def test_rounds_to_nearest_hour(spark, value, time, rounded):
    clock.register_sql_functions(spark)
    assert value(
        clock.tick_start(clock.nearest_hour(timestamp_literal(time)), HOUR)
    ) == at(rounded)
    assert value(expr(f"round_to_closest_hour(TIMESTAMP_NTZ '{time}')")) == at(rounded)


def test_rounding_preserves_null(spark, value):
    clock.register_sql_functions(spark)
    assert value(expr("round_to_closest_hour(NULL)")) is None


def test_boundaries_are_counted_rather_than_elapsed_time(value):
    start = timestamp_literal("2024-01-01 00:00:59")
    end = timestamp_literal("2024-01-02 00:01:00")
    assert value(clock.boundaries_crossed(start, end)) == 1441
    start = timestamp_literal("2023-01-03 01:59:59")
    end = timestamp_literal("2023-01-03 03:00:01")
    assert value(clock.boundaries_crossed(start, end, HOUR)) == 2


def test_elapsed_time_ignores_dst_transitions(value):
    start = timestamp_literal("2024-03-31 02:00")
    end = timestamp_literal("2024-03-31 05:00")
    assert value(clock.elapsed_micros(start, end)) == 3 * clock.MICROS_PER_HOUR


def test_add_month_preserves_time_and_clamps_day(value):
    assert value(clock.add_month(timestamp_literal("2024-01-31 10:00"))) == at(
        "2024-02-29 10:00"
    )
    assert value(clock.add_month(timestamp_literal("2024-04-30 10:00"))) == at(
        "2024-05-30 10:00"
    )


def test_hour_of_week_previous_midnight_and_month_start(value):
    sunday_night = timestamp_literal("2024-03-31 23:59:59")
    assert value(clock.hour_of_week(clock.to_tick(sunday_night, HOUR))) == 167
    assert value(clock.previous_midnight(sunday_night)) == at("2024-03-30")
    assert value(clock.month_start(sunday_night)) == date(2024, 3, 1)


def test_surrogate_keys(value):
    area = lit("A")
    assert (
        value(surrogate_key(area, timestamp_literal("2024-01-01")))
        == "ad58c19144c1537f938b9b31f653923b"
    )
    with_fraction = surrogate_key(area, timestamp_literal("2024-01-01 00:00:00.120000"))
    assert value(with_fraction) == "e3304804d000c0e0353cb0e5f04fad9e"
    without_area = surrogate_key(timestamp_literal("2023-12-31 23:00"), lit(None))
    assert value(without_area) == "6e56d4308f823fa6625a65ee54d7ec8c"


@pytest.mark.parametrize(
    ("raw", "clean"), [(" Ab ", "ab"), ("\tÄ", "\tÄ"), ("  ", None)]
)
def test_only_spaces_and_ascii_case_are_normalized(value, raw, clean):
    assert value(normalize_id(lit(raw))) == clean


@pytest.mark.parametrize(("amount", "expected"), [(4.35, 435), (-0.29, -29), (None, 0)])
def test_cents_conversion_is_exact(value, amount, expected):
    assert value(cents(lit(amount).cast("double"))) == expected
