"""Build the default radius timeline and reduction events under the original and corrected rules.

*Frontfill* forward-fills an area's last known state by one month, so that reports extend past its
last event. The original rules do this with an extra row and are retained because published figures
depend on them. The corrected rules close the open run instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from reachline.functions.clock import (
    TimestampLike,
    add_month,
    boundaries_crossed,
    timestamp_literal,
    integer_divide,
)
from reachline.operators.history import History, next_non_null, previous_non_null
from reachline.plans.runs import (
    build_log_history,
    reduction_flag,
    build_run_history,
    with_defaults,
    with_run_ends,
)
from reachline.schemas import (
    AREA_ID,
    DEFAULT_RADIUS,
    EVENT_END,
    EVENT_TIME,
    LOADED_AT,
    RADIUS,
)

# Under the original rules, one unit of event_duration is this many minutes rather than an hour.
ORIGINAL_DURATION_MINUTES = 24


def run_timeline(runs: History) -> DataFrame:
    """Return one row per run with its radius and default radius, without frontfill."""
    return runs.rows.selectExpr(
        AREA_ID,
        "run_start AS event_started",
        "run_end AS event_ended",
        RADIUS,
        DEFAULT_RADIUS,
    )


def timeline_as_of(log: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Build a `run_timeline` ending at ``as_of`` from the events that occurred and were loaded by then."""
    snapshot = log.where(
        (col(EVENT_TIME) < timestamp_literal(as_of))
        & (col(LOADED_AT) <= timestamp_literal(as_of))
    )
    return run_timeline(
        build_run_history(build_log_history(snapshot), open_until=as_of)
    )


def original_timeline(events: History) -> DataFrame:
    """Return one row per run, plus one frontfill row per area with a null start time."""
    runs = build_run_history(events).with_columns(month_later=add_month("run_start"))
    return _with_frontfill(runs.rows, seed="run_end IS NULL").selectExpr(
        AREA_ID,
        DEFAULT_RADIUS,
        "if(is_frontfill, NULL, run_start) AS event_started",
        "if(is_frontfill, month_later, run_end) AS event_ended",
    )


def corrected_timeline(events: History) -> DataFrame:
    """Return one row per run, closing the open run one month after the area's last event."""
    return build_run_history(events).rows.select(
        AREA_ID,
        DEFAULT_RADIUS,
        col("run_start").alias("event_started"),
        coalesce("run_end", add_month("last_event_at")).alias("event_ended"),
    )


def original_events(events: History) -> DataFrame:
    """Return each event with its default radius, duration and reduction flag under the original rules.

    Events in the open run have no default. Each area also gets a placeholder frontfill event after
    its last event in a closed run or, if it has no closed run, after its last event.
    """
    duration_minutes = boundaries_crossed(EVENT_TIME, EVENT_END)
    enriched_events = (
        with_defaults(with_run_ends(events))
        .scan(
            next_is_open=next_non_null("run_end IS NULL"),
            earlier_run_end=previous_non_null("run_end"),
        )
        .with_columns(
            duration=integer_divide(duration_minutes, ORIGINAL_DURATION_MINUTES),
            month_later=add_month(EVENT_TIME),
            closed_default=f"if(run_end IS NULL, NULL, {DEFAULT_RADIUS})",
        )
    )
    frontfill_predicate = f"if(run_end IS NULL, {EVENT_END} IS NULL AND earlier_run_end IS NULL, next_is_open)"
    return _with_frontfill(enriched_events.rows, frontfill_predicate).selectExpr(
        AREA_ID,
        f"closed_default AS {DEFAULT_RADIUS}",
        f"if(is_frontfill, {EVENT_END}, {EVENT_TIME}) AS {EVENT_TIME}",
        f"if(is_frontfill, month_later, {EVENT_END}) AS {EVENT_END}",
        "if(is_frontfill, 0, duration) AS event_duration",
        f"if(is_frontfill, 0, int({RADIUS} < closed_default)) AS is_radius_reduction",
        "if(is_frontfill, 'TRUE', 'FALSE') AS is_frontfill",
    )


def corrected_events(events: History) -> DataFrame:
    """Return each event with its default radius, duration in hours and reduction flag.

    An area's last event lasts one month, is flagged as frontfill and is classified like any other.
    """
    event_end = coalesce(EVENT_END, add_month(EVENT_TIME))
    return with_defaults(with_run_ends(events)).rows.select(
        AREA_ID,
        DEFAULT_RADIUS,
        EVENT_TIME,
        event_end.alias(EVENT_END),
        (boundaries_crossed(EVENT_TIME, event_end) / 60).alias("event_duration"),
        reduction_flag(),
        expr(f"if({EVENT_END} IS NULL, 'TRUE', 'FALSE') AS is_frontfill"),
    )


def _with_frontfill(df: DataFrame, seed: str) -> DataFrame:
    """Duplicate the rows matching the ``seed`` predicate and set ``is_frontfill`` on the copies.

    Uses ``explode`` because a union would compute ``df`` twice.
    """
    flags_sql = f"if({seed}, array(false, true), array(false))"
    return df.selectExpr("*", f"explode({flags_sql}) AS is_frontfill")
