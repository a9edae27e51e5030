"""Incremental recomputation of the part of each area's history that new log rows can affect."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, least, lit, max_by, when

from reachline.functions.clock import DAY, DAYS_PER_WEEK, to_day_tick, to_tick
from reachline.operators.history import History
from reachline.operators.relational import Lookup, build_pushdown_filter, union_by_name
from reachline.plans.runs import INITIAL_DEFAULT
from reachline.plans.timeline import run_timeline
from reachline.schemas import (
    AREA_ID,
    DEFAULT_RADIUS,
    EVENT_TIME,
    RADIUS,
    RADIUS_EVENT_SCHEMA,
)
from reachline.sources.merge import replace_part
from reachline.sources.store import UNDATED, TableMetadata, Table


@dataclass(frozen=True)
class Revision:
    """The restart point from which each area with new rows must be recomputed.

    An area restarts at the start of its last unreduced run that ended before the earliest new row.
    New rows cannot change that run or its default, and no episode spans it. Without a stored
    timeline, ``restarts`` is None and the full history is recomputed.

    Nearly all areas restart after ``horizon``, one week before the earliest new row. Older files
    are read only if they contain one of the few inactive areas that restart earlier.
    """

    restarts: Lookup | None = None
    first_day: int = 0
    horizon: int = 0
    is_quiet: Column | None = None

    @classmethod
    def of(cls, timeline: Table, new_rows: DataFrame) -> Revision:
        """Determine which part of a stored timeline to recompute for the new log rows."""
        if not timeline.version:
            return cls()
        valid_rows = new_rows.dropna(subset=RADIUS_EVENT_SCHEMA.names)
        changed_areas = Lookup(
            valid_rows.groupBy(AREA_ID).agg(F.min(EVENT_TIME).alias("changed_at")),
            [AREA_ID],
        )
        earliest_change = (
            changed_areas.table.agg(F.min("changed_at")).first()[0] or datetime.max
        )
        horizon = to_day_tick(earliest_change) - DAYS_PER_WEEK
        restart_points = Lookup(
            _find_restart_points(changed_areas, timeline.read_from(horizon)), [AREA_ID]
        )
        inactive_areas = restart_points.table.where(
            ~col("is_settled") | (to_tick("restart_at", DAY) < horizon)
        )
        if inactive_areas.isEmpty():
            return cls(restart_points, horizon, horizon)
        inactive_filter = build_pushdown_filter(inactive_areas.select(AREA_ID))
        extended_revision = cls(
            None, 0, horizon, lit(True) if inactive_filter is None else inactive_filter
        )
        restart_points = Lookup(
            _find_restart_points(changed_areas, extended_revision.nearby(timeline)),
            [AREA_ID],
        )
        earliest_restart = restart_points.table.agg(F.min("restart_at")).first()[0]
        return replace(
            extended_revision,
            restarts=restart_points,
            first_day=to_day_tick(earliest_restart),
        )

    def nearby(self, table: Table) -> DataFrame:
        """Read a pruned subset that includes all rows starting at or after their area's restart point."""
        older_days = {
            day
            for day in table.days - {UNDATED}
            if self.first_day <= day < self.horizon
        }
        recent_rows = table.read_from(self.horizon)
        return (
            union_by_name([recent_rows, table.read(older_days).where(self.is_quiet)])
            if older_days
            else recent_rows
        )

    def log_rows(self, log: DataFrame) -> DataFrame:
        """Return the log rows to reprocess, with each area's default radius at its restart point."""
        return self._since_restart(log, EVENT_TIME)

    def covered(self, table: Table, time: str) -> DataFrame:
        """Return the rows of a derived table that this revision replaces, based on their start ``time``."""
        return self._since_restart(self.nearby(table), time).select(*table.schema.names)

    def store_runs(
        self, timeline: Table, runs: History, metadata: TableMetadata | None = None
    ) -> DataFrame:
        """Merge the recomputed runs into the stored timeline and return those that changed."""
        read_affected_rows = partial(self.covered, time="event_started")
        return replace_part(
            timeline,
            read_affected_rows,
            run_timeline(runs),
            ["event_started", AREA_ID],
            metadata,
        )

    def _since_restart(self, df: DataFrame, time: str) -> DataFrame:
        if self.restarts is None:
            return df
        matched = self.restarts.join(df, "inner").where(f"{time} >= restart_at")
        return matched.drop("restart_at", "is_settled")


def _find_restart_points(changed_areas: Lookup, runs: DataFrame) -> DataFrame:
    is_finalized = expr(
        f"event_ended < changed_at AND ({RADIUS} < {DEFAULT_RADIUS}) IS NOT TRUE"
    )
    finalized_run_start = when(is_finalized, col("event_started"))
    history_start = F.min(least("event_started", "changed_at"))
    by_area = union_by_name(
        [changed_areas.join(runs, "inner"), changed_areas.table]
    ).groupBy(AREA_ID)
    return by_area.agg(
        coalesce(F.max(finalized_run_start), history_start).alias("restart_at"),
        max_by(DEFAULT_RADIUS, finalized_run_start).alias(INITIAL_DEFAULT),
        (count(finalized_run_start) > 0).alias("is_settled"),
    )
