"""Derive runs, default radii and reduction episodes from radius events.

A *run* is a maximal interval in which an area's radius is constant. It ends at the next change, so
the last run is open. A closed run that lasts longer than the threshold makes its radius the area's
*default*, from the run's start until another run qualifies. An *episode* is a sequence of
consecutive runs below the default.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from reachline.functions.clock import (
    TimestampLike,
    boundaries_crossed,
    timestamp_literal,
)
from reachline.operators.history import (
    History,
    next_non_null,
    previous_non_null,
    running_total,
)
from reachline.plans.facts import get_latest_events
from reachline.schemas import AREA_ID, DEFAULT_RADIUS, EVENT_END, EVENT_TIME, RADIUS

THRESHOLD_MINUTES = 24 * 60

# Optional input column for a log that starts mid-history: the default radius in effect at that point.
INITIAL_DEFAULT = "initial_default"


def build_event_history(events: DataFrame, log: DataFrame | None = None) -> History:
    """Order deduplicated events and add their end time, ``previous_radius`` and ``starts_run``.

    If the events are not materialized, pass their raw source ``log``, which is cheaper to count.
    """
    initial_default_sql = (
        INITIAL_DEFAULT if INITIAL_DEFAULT in events.columns else "bigint(NULL)"
    )
    return (
        History.of(
            events.selectExpr(
                AREA_ID,
                EVENT_TIME,
                RADIUS,
                f"{initial_default_sql} AS {INITIAL_DEFAULT}",
            ),
            keys=[AREA_ID],
            order=[EVENT_TIME],
            sized_by=[events if log is None else log],
        )
        .scan(
            previous_radius=previous_non_null(RADIUS),
            event_number=running_total("1"),
            **{EVENT_END: next_non_null(EVENT_TIME)},
        )
        .with_columns(starts_run=f"{RADIUS} IS DISTINCT FROM previous_radius")
    )


def build_log_history(log: DataFrame) -> History:
    """Build the event history from a raw log, handling duplicates, corrections and incomplete rows."""
    return build_event_history(get_latest_events(log), log)


def promoted_radius_sql(threshold_minutes: int) -> str:
    """Return SQL for the radius of a run that becomes the default; null for all other rows."""
    return f"if(run_minutes > {threshold_minutes:d}, {RADIUS}, NULL)"


def reduction_flag() -> Column:
    """Return a column that is 1 if the radius is below the default, else 0; null without a default."""
    return expr(f"int({RADIUS} < {DEFAULT_RADIUS})").alias("is_radius_reduction")


def with_run_ends(events: History, open_until: TimestampLike | None = None) -> History:
    """Add the run's ``run_end`` and the area's ``last_event_at`` to each event.

    The first event of a run also gets ``run_minutes`` and ``event_count``. If ``open_until`` is
    set, the last run is treated as closed at that time.
    """
    is_last_event = f"{EVENT_END} IS NULL"
    events_with_ends = events.scan(
        run_end=next_non_null(f"if(starts_run, {EVENT_TIME}, NULL)"),
        last_event_at=next_non_null(f"if({is_last_event}, {EVENT_TIME}, NULL)"),
        run_last_number=next_non_null(
            f"CASE WHEN starts_run THEN event_number - 1 WHEN {is_last_event} THEN event_number END"
        ),
    )
    if open_until is not None:
        events_with_ends = events_with_ends.with_columns(
            run_end=coalesce("run_end", timestamp_literal(open_until))
        )
    return events_with_ends.with_columns(
        last_event_at=f"coalesce(last_event_at, {EVENT_TIME})",
        run_minutes=boundaries_crossed(EVENT_TIME, "if(starts_run, run_end, NULL)"),
        event_count="if(starts_run, coalesce(run_last_number - event_number, 0) + 1, NULL)",
    )


def with_defaults(
    events_with_ends: History, threshold_minutes: int = THRESHOLD_MINUTES
) -> History:
    """Add the effective default radius, the ``previous_default`` before the row, and ``is_reduced``."""
    promoted_sql = promoted_radius_sql(threshold_minutes)
    default_sql = f"coalesce({promoted_sql}, previous_default, {INITIAL_DEFAULT})"
    return events_with_ends.scan(
        previous_default=previous_non_null(promoted_sql)
    ).with_columns(
        **{DEFAULT_RADIUS: default_sql},
        is_reduced=f"({RADIUS} < {default_sql}) IS TRUE",
    )


def build_base_runs(
    events: History, open_until: TimestampLike | None = None
) -> History:
    """Return one row per run, from ``run_start`` to ``run_end``, without the default radius."""
    # Filter out no-op events early, but keep the last event, which timestamps the open run.
    boundary_events = events.where(f"starts_run OR {EVENT_END} IS NULL")
    runs = with_run_ends(boundary_events, open_until).where("starts_run")
    return runs.with_columns(run_start=EVENT_TIME)


def build_run_history(
    events: History,
    open_until: TimestampLike | None = None,
    threshold_minutes: int = THRESHOLD_MINUTES,
) -> History:
    """Return one row per run with its default radius."""
    return with_defaults(build_base_runs(events, open_until), threshold_minutes)


def build_runs_from_log(log: DataFrame) -> History:
    """Build the run history from a raw log. See `build_run_history`."""
    return build_run_history(build_log_history(log))


def episodes(runs: History) -> DataFrame:
    """Return one row per episode. ``episode_end`` is null if the episode includes the open run."""
    # An area's first run is never reduced, so every episode starts where an unreduced run ends.
    labelled_runs = runs.scan(
        episode_start=previous_non_null("if(is_reduced, NULL, run_end)")
    )
    return (
        labelled_runs.rows.where("is_reduced")
        .groupBy(AREA_ID, "episode_start")
        .agg(
            expr("if(count(run_end) = count(*), max(run_end), NULL)").alias(
                "episode_end"
            ),
            F.max(DEFAULT_RADIUS).alias(DEFAULT_RADIUS),
            F.min(RADIUS).alias("min_radius"),
            count("*").alias("run_count"),
        )
    )


def find_radius_cuts(events: History) -> DataFrame:
    """Return the area and time of every event that decreases the radius, regardless of the default."""
    return events.rows.where(f"{RADIUS} < previous_radius").select(AREA_ID, EVENT_TIME)
