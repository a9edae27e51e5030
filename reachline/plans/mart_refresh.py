"""Incrementally refresh the stored hourly mart so that it matches a full rebuild.

The mart records its input versions in the table metadata. A refresh processes the rows changed
since those versions, so it is safe to retry after an interruption. A lookback window is not enough:
one new event can make a run's radius the default and change hours that are months old.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, greatest, isnull, least, lit

from reachline.functions.clock import (
    DAY,
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    MICROSECOND,
    is_in_ticks,
    to_tick,
)
from reachline.operators.relational import Lookup, find_differing_rows, union_by_name
from reachline.operators.spans import spread
from reachline.plans.hours import Calendar
from reachline.plans.mart import estimate_area_group_count, with_uncovered_hours
from reachline.schemas import (
    AREA_ID,
    AREA_HOUR_ID,
    EVENT_END,
    EVENT_TIME,
    PERIOD_START,
    TIME_RECEIVED,
)
from reachline.session import BULK_ROWS, materialize, temporary_results
from reachline.sources.merge import replace_part
from reachline.sources.store import TableMetadata, Table

# Comparing one hourly row with its stored version moves about as many bytes as writing this many rows.
_COMPARISON_COST = 8


@dataclass(frozen=True)
class StoredMart:
    """The mart table, its source tables, and the rules that build its area rows.

    If ``events`` is partitioned, it must be partitioned by event end time.
    """

    table: Table
    log: Table
    events: Table
    purchases: Table
    calendar: Calendar
    rules: Callable[[DataFrame, DataFrame, Calendar, int | None], DataFrame]

    def refresh(self) -> None:
        """Recompute the areas and days affected by changed rows, and write the hours that differ.

        If a large change affects a significant share of its partitions, they are overwritten instead.
        The whole mart is rebuilt if its fact tables were rebuilt or the output schema has changed.
        """
        current_inputs = {
            "log": self.log.version,
            "events": self.events.version,
            "purchases": self.purchases.version,
            "calendar": self.calendar.hours_by_day(),
        }
        previous_inputs = self.table.notes
        if previous_inputs == current_inputs:
            return
        with temporary_results(self.table.spark):
            if previous_inputs.keys() != current_inputs.keys() or not self._update(
                previous_inputs, current_inputs
            ):
                mart_df = self._all_rows(
                    self.events.read(), self.purchases.read(), self.calendar
                )
                self.table.replace(mart_df, current_inputs, arranged=True)

    def _all_rows(
        self, events: DataFrame, purchases: DataFrame, calendar: Calendar
    ) -> DataFrame:
        area_rows = self.rules(
            events, purchases, calendar, estimate_area_group_count(events, calendar)
        )
        return with_uncovered_hours(area_rows, events, calendar)

    def _update(self, previous: TableMetadata, current: TableMetadata) -> bool:
        """Update the mart incrementally. Return False if a full rebuild is required."""
        sale_changes = self.purchases.changes_since(previous["purchases"])
        event_changes = self._revised_events(previous)
        if sale_changes is None or event_changes is None:
            return False
        changed_calendar_days = {
            int(day)
            for day, _ in previous["calendar"].items() ^ current["calendar"].items()
        }
        all_days = changed_calendar_days.union(map(int, current["calendar"]))
        # Under the original rules, a purchase at midnight also counts on the previous day.
        sale_days = array(
            to_tick(col(TIME_RECEIVED) - MICROSECOND, DAY), to_tick(TIME_RECEIVED, DAY)
        )
        changes = [
            sale_changes.select(AREA_ID, explode(sale_days).alias("day")),
            _get_covered_area_days(event_changes, all_days),
        ]
        if changed_calendar_days:
            changes.append(
                _get_covered_area_days(self.events.read(), changed_calendar_days)
            )
        day_and_week_later = explode(array("day", col("day") + DAYS_PER_WEEK))
        affected_area_days = (
            union_by_name(changes).dropna().withColumn("day", day_and_week_later)
        )
        affected_area_days = materialize(
            affected_area_days.where(is_in_ticks("day", all_days)).distinct()
        )
        area_counts = dict(affected_area_days.groupBy("day").count().collect())
        days = changed_calendar_days.union(area_counts)
        estimated_rows = sum(area_counts.values()) * HOURS_PER_DAY
        partition_days = self.table.whole_partitions(days)
        is_large = estimated_rows >= BULK_ROWS.get(self.table.spark)
        if (
            is_large
            and estimated_rows * _COMPARISON_COST
            >= self.table.read(partition_days).count()
        ):
            return self._rewrite(partition_days, current)

        def filter_affected_rows(df: DataFrame) -> DataFrame:
            with_day = df.withColumn("day", to_tick(PERIOD_START, DAY))
            return with_day.join(affected_area_days, [AREA_ID, "day"], "semi").select(
                *df.columns
            )

        def read_rows_to_replace(table: Table) -> DataFrame:
            stored_df = table.read(days)
            return union_by_name(
                [filter_affected_rows(stored_df), stored_df.where(isnull(AREA_ID))]
            )

        input_days = _with_shifted_days(days, -DAYS_PER_WEEK)
        events = self.events.read_from(min(input_days, default=math.inf))
        areas = Lookup(affected_area_days.select(AREA_ID).distinct(), [AREA_ID])
        facts = (
            areas.join(df, "semi")
            for df in (events, self.purchases.read(_with_shifted_days(input_days, 1)))
        )
        mart_df = filter_affected_rows(
            self.rules(*facts, self.calendar.on_days(input_days), None)
        )
        mart_df = with_uncovered_hours(mart_df, events, self.calendar.on_days(days))
        if not self.table.has_layout(mart_df.schema):
            return False
        replace_part(self.table, read_rows_to_replace, mart_df, [AREA_HOUR_ID], current)
        return True

    def _rewrite(self, days: set[int], current_inputs: TableMetadata) -> bool:
        """Overwrite the given days for all areas. Return False if the schema has changed."""
        input_days = _with_shifted_days(days, -DAYS_PER_WEEK)
        facts = self.events.read_from(min(input_days)), self.purchases.read(
            _with_shifted_days(input_days, 1)
        )
        mart_df = self._all_rows(*facts, self.calendar.on_days(input_days))
        if not self.table.has_layout(mart_df.schema):
            return False
        replacement_df = mart_df.where(is_in_ticks(to_tick(PERIOD_START, DAY), days))
        self.table.replace_days(replacement_df, days, current_inputs, arranged=True)
        return True

    def _revised_events(self, previous_inputs: TableMetadata) -> DataFrame | None:
        """Return added and removed events. After a rebuild, only areas with new log rows differ."""
        if (
            event_changes := self.events.changes_since(previous_inputs["events"])
        ) is not None:
            return event_changes
        if (log_changes := self.log.changes_since(previous_inputs["log"])) is None:
            return None
        areas = Lookup(log_changes.select(AREA_ID).distinct(), [AREA_ID])
        old_events = self.events.read(version=previous_inputs["events"])
        new_events = self.events.read()
        return find_differing_rows(
            areas.join(old_events, "semi"), areas.join(new_events, "semi")
        )


def explode_area_days(
    intervals: DataFrame, start_column: str, end_column: str, days: set[int]
) -> DataFrame:
    """Explode intervals into (area, ``day``) rows within ``days``. A null end is unbounded."""
    first_day = greatest(to_tick(start_column, DAY), lit(min(days, default=0)))
    last_day = least(to_tick(end_column, DAY), lit(max(days, default=-1)))
    return (
        spread(intervals, first_day, last_day, "day")
        .where(is_in_ticks("day", days))
        .select(AREA_ID, "day")
    )


def days_of(area_days: DataFrame) -> set[int]:
    """Collect the distinct days from the output of `explode_area_days`."""
    return {day for (day,) in area_days.select("day").distinct().collect()}


def _get_covered_area_days(events: DataFrame, days: set[int]) -> DataFrame:
    # In the mart, an event with a null end time covers no hours.
    return explode_area_days(
        events.dropna(subset=[EVENT_TIME, EVENT_END]), EVENT_TIME, EVENT_END, days
    )


def _with_shifted_days(days: set[int], offset: int) -> set[int]:
    """Return ``days`` plus each day shifted by ``offset``, skipping negative shifted ticks."""
    return days | {day + offset for day in days if day + offset >= 0}
