"""The reporting calendar: one row per hour."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    zeroifnull,
)

from reachline.functions.clock import (
    HOUR,
    HOURS_PER_DAY,
    add_month,
    is_in_ticks,
    tick_start,
    to_tick,
    integer_divide,
)
from reachline.operators.relational import union_by_name
from reachline.operators.spans import spread
from reachline.schemas import EVENT_TIME, PERIOD_END, PERIOD_START, TIME_RECEIVED
from reachline.session import checkpoint


@dataclass(frozen=True)
class Calendar:
    """The hour ticks to report on, stored in the ``hour`` column. The range may have gaps."""

    hours: DataFrame
    first: int
    last: int

    @classmethod
    def of(cls, periods: DataFrame) -> Calendar:
        """Build a calendar from a table of distinct clock hours; see `is_clock_hour`."""
        hours = periods.select(to_tick(PERIOD_START, HOUR).alias("hour"))
        first_hour, last_hour = hours.agg(F.min("hour"), F.max("hour")).first()
        return (
            cls(hours, 0, -1)
            if first_hour is None
            else cls(hours, first_hour, last_hour)
        )

    def on_days(self, days: Collection[int]) -> Calendar:
        """Filter the calendar to the given day ticks."""
        return Calendar(
            self.hours.where(is_in_ticks(integer_divide("hour", HOURS_PER_DAY), days)),
            max(self.first, min(days, default=0) * HOURS_PER_DAY),
            min(self.last, (max(days, default=-1) + 1) * HOURS_PER_DAY - 1),
        )

    def hours_by_day(self) -> dict[str, int]:
        """Return a compact snapshot mapping each day tick (as a string) to a bitmask of its hours."""
        grouped_by_day = self.hours.groupBy(
            integer_divide("hour", HOURS_PER_DAY).cast("string")
        )
        return dict(
            grouped_by_day.agg(
                expr(f"bit_or(shiftleft(1, hour % {HOURS_PER_DAY}))")
            ).collect()
        )

    def spread(self, df: DataFrame, first_hour: Column, last_hour: Column) -> DataFrame:
        """Explode each row into one per calendar ``hour`` from ``first_hour`` to ``last_hour``."""
        exploded = spread(
            df.where(first_hour <= last_hour),
            greatest(first_hour, lit(self.first)),
            least(last_hour, lit(self.last)),
            "hour",
        )
        return exploded.join(self.hours, "hour", "semi")


def is_clock_hour() -> Column:
    """Check that a period starts on the hour and lasts one hour; false if either bound is null."""
    start = col(PERIOD_START)
    is_aligned = start == tick_start(to_tick(start, HOUR), HOUR)
    return coalesce(is_aligned & (col(PERIOD_END) == start + HOUR), lit(False))


def completed_calendar(
    periods: DataFrame, log: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Extend the calendar with every hour from the first raw fact to a month after the last.

    Each hour includes an ``is_new`` flag and a row count for each raw table.
    """
    timestamps = union_by_name(
        [
            log.select(col(EVENT_TIME).alias("time"), lit(True).alias("is_log")),
            purchases.select(
                col(TIME_RECEIVED).alias("time"), lit(False).alias("is_log")
            ),
        ]
    )
    hourly_counts = checkpoint(
        timestamps.dropna()
        .groupBy(to_tick("time", HOUR).alias("hour"))
        .agg(
            count_if("is_log").alias("log_rows"),
            count_if(~col("is_log")).alias("purchase_rows"),
        )
    )
    frontfill_end = to_tick(add_month(tick_start(F.max("hour"), HOUR)), HOUR)
    first_hour, last_hour = hourly_counts.agg(F.min("hour"), frontfill_end).first()
    first_hour, last_hour = (0, -1) if first_hour is None else (first_hour, last_hour)
    required_hours = periods.sparkSession.range(first_hour, last_hour + 1).toDF("hour")
    existing_hours = periods.select(
        to_tick(PERIOD_START, HOUR).alias("hour"), lit(True).alias("is_listed")
    )
    start = tick_start("hour", HOUR)
    return (
        union_by_name([hourly_counts, required_hours, existing_hours])
        .groupBy(start.alias(PERIOD_START), (start + HOUR).alias(PERIOD_END))
        .agg(
            (count("is_listed") == 0).alias("is_new"),
            zeroifnull(F.sum("log_rows")).alias("log_rows"),
            zeroifnull(F.sum("purchase_rows")).alias("purchase_rows"),
        )
    )
