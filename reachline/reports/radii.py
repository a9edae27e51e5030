"""Reports on how each area's radius and default radius change over time."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    inline,
    isnull,
    least,
    lit,
    percentile,
    when,
    zeroifnull,
)

from reachline.functions.clock import (
    DAY,
    MICROS_PER_HOUR,
    TimestampLike,
    boundaries_crossed,
    day_tick_to_date,
    timestamp_literal,
)
from reachline.operators.history import (
    History,
    forward_fill,
    next_non_null,
    previous_non_null,
    running_total,
)
from reachline.operators.spans import overlap_micros, spread, overlapping_tick_range
from reachline.plans.runs import (
    THRESHOLD_MINUTES,
    build_base_runs,
    build_runs_from_log,
    promoted_radius_sql,
    reduction_flag,
    with_defaults,
    with_run_ends,
)
from reachline.schemas import AREA_ID, DEFAULT_RADIUS, EVENT_END, EVENT_TIME, RADIUS


def get_run_intervals(runs: History) -> DataFrame:
    """Return each area's runs, numbered from 0, with their durations and default radii."""
    return runs.scan(run_number=running_total("1")).rows.selectExpr(
        AREA_ID,
        "run_number - 1 AS interval_ordinal",
        RADIUS,
        "run_start AS interval_start",
        "run_end AS interval_end",
        "run_minutes AS interval_minutes",
        "event_count",
        DEFAULT_RADIUS,
    )


def build_event_audit_trail(events: History) -> DataFrame:
    """Return each event with the intermediate values used to derive its default and reduction flag."""
    enriched_events = with_defaults(with_run_ends(events)).scan(
        runs_begun=running_total("int(starts_run)"),
        interval_start=forward_fill(f"if(starts_run, {EVENT_TIME}, NULL)"),
    )
    interval_minutes = boundaries_crossed("interval_start", "run_end")
    return enriched_events.rows.select(
        AREA_ID,
        EVENT_TIME,
        EVENT_END,
        RADIUS,
        expr(f"({RADIUS} != previous_radius) IS TRUE AS is_change"),
        expr("runs_begun - 1 AS interval_ordinal"),
        "interval_start",
        col("run_end").alias("interval_end"),
        interval_minutes.alias("interval_minutes"),
        (zeroifnull(interval_minutes) > THRESHOLD_MINUTES).alias("sets_default"),
        DEFAULT_RADIUS,
        reduction_flag(),
    )


def get_current_area_states(runs: History) -> DataFrame:
    """Return each area's open run with its default radius and reduction flag."""
    return runs.rows.where(isnull("run_end")).select(
        AREA_ID,
        RADIUS,
        col("run_start").alias("held_since"),
        "last_event_at",
        "previous_radius",
        DEFAULT_RADIUS,
        reduction_flag(),
    )


def find_pending_promotions(
    log: DataFrame, as_of: TimestampLike, near_minutes: int
) -> DataFrame:
    """Find areas whose radius at ``as_of`` differs from the default, with their promotion status."""
    states = get_current_area_states(
        build_runs_from_log(log.where(col(EVENT_TIME) <= timestamp_literal(as_of)))
    )
    held_minutes = boundaries_crossed("held_since", timestamp_literal(as_of))
    status = when(held_minutes > THRESHOLD_MINUTES, "due").when(
        held_minutes >= near_minutes, "near"
    )
    return states.where(~col(RADIUS).eqNullSafe(col(DEFAULT_RADIUS))).select(
        AREA_ID,
        RADIUS,
        DEFAULT_RADIUS,
        "held_since",
        held_minutes.alias("held_minutes"),
        status.otherwise("early").alias("status"),
    )


def default_changes(runs: History) -> DataFrame:
    """Return each area's default radius history, one row per validity interval (SCD Type 2)."""
    changes = runs.where(f"{DEFAULT_RADIUS} IS DISTINCT FROM previous_default")
    return changes.scan(valid_to=next_non_null("run_start")).rows.selectExpr(
        AREA_ID,
        "run_start AS valid_from",
        "valid_to",
        DEFAULT_RADIUS,
        "previous_default",
        f"{DEFAULT_RADIUS} - previous_default AS change_meters",
    )


def summarize_run_lengths(runs: History) -> DataFrame:
    """Compute duration statistics for closed runs by area and radius relative to the default."""
    radius = col(RADIUS)
    default = col(DEFAULT_RADIUS)
    state = when(radius < default, "below").when(radius == default, "at")
    state = state.when(radius > default, "above").otherwise("unknown")
    # `percentile` buffers one entry per distinct duration. An area's runs do not overlap, so ten
    # years of data contain at most about 3,300 distinct durations, regardless of the run count.
    percentiles = percentile("run_minutes", [0.5, 0.9])
    return (
        runs.rows.dropna(subset="run_end")
        .groupBy(AREA_ID, state.alias("run_state"))
        .agg(
            count("*").alias("run_count"),
            avg("run_minutes").alias("mean_minutes"),
            percentiles[0].alias("median_minutes"),
            percentiles[1].alias("p90_minutes"),
            F.max("run_minutes").alias("max_minutes"),
        )
    )


def compute_daily_coverage(runs: History, as_of: TimestampLike) -> DataFrame:
    """Compute each area's daily time-weighted radius and hours below and above the default."""
    intervals = runs.rows.withColumn(
        "run_end", least("run_end", timestamp_literal(as_of))
    )
    intervals = intervals.where("run_start < run_end")
    daily_segments = spread(
        intervals, *overlapping_tick_range("run_start", "run_end", DAY), "day"
    )
    daily_segments = daily_segments.withColumn(
        "micros", overlap_micros("run_start", "run_end", "day", DAY)
    )
    radius = col(RADIUS)
    default = col(DEFAULT_RADIUS)
    micros = col("micros")
    weighted_radius = radius.cast("decimal(19,0)") * micros.cast("decimal(11,0)")

    def sum_hours(condition: Column) -> Column:
        return F.sum(when(condition, micros).otherwise(0)) / MICROS_PER_HOUR

    return daily_segments.groupBy(
        AREA_ID, day_tick_to_date("day").alias("period_date")
    ).agg(
        sum_hours(lit(True)).alias("covered_hours"),
        (F.sum(weighted_radius).cast("double") / F.sum(micros)).alias("mean_radius"),
        F.min(radius).alias("min_radius"),
        sum_hours(radius < default).alias("reduced_hours"),
        sum_hours(radius > default).alias("widened_hours"),
    )


def compute_threshold_sensitivity(
    events: History, thresholds: Sequence[int]
) -> DataFrame:
    """Compute each area's defaults and reduced time for all thresholds in a single pass."""
    previous_defaults = {
        f"default_before_{threshold}": previous_non_null(promoted_radius_sql(threshold))
        for threshold in thresholds
    }

    def build_metrics_sql(threshold: int) -> str:
        previous_default = f"default_before_{threshold}"
        default = f"coalesce({promoted_radius_sql(threshold)}, {previous_default})"
        reduced_minutes = f"if({RADIUS} < {default}, run_minutes, NULL)"
        return f"""struct(
            {threshold} AS threshold_minutes,
            {AREA_ID},
            count_if({default} IS DISTINCT FROM {previous_default}) AS default_changes,
            max({default}) FILTER (WHERE run_end IS NULL) AS final_default,
            count({reduced_minutes}) AS reduced_runs,
            coalesce(sum({reduced_minutes}), 0) AS reduced_minutes
        )"""

    metrics = expr(
        f"array({', '.join(map(build_metrics_sql, thresholds))}) AS outcomes"
    )
    runs = build_base_runs(events).scan(**previous_defaults).rows
    return runs.groupBy(AREA_ID).agg(metrics).select(inline("outcomes"))


def detect_flapping_bursts(
    events: History, max_gap: timedelta, min_changes: int
) -> DataFrame:
    """Find bursts of at least ``min_changes`` radius changes spaced at most ``max_gap`` apart."""
    event_time = col(EVENT_TIME)
    changes = events.where(col(RADIUS) != col("previous_radius"))
    changes = changes.scan(changed_before=previous_non_null(EVENT_TIME))
    is_burst_start = isnull("changed_before") | (
        event_time > col("changed_before") + max_gap
    )
    return (
        changes.with_columns(opens_burst=is_burst_start)
        .scan(burst_start=forward_fill(f"if(opens_burst, {EVENT_TIME}, NULL)"))
        .rows.groupBy(AREA_ID, "burst_start")
        .agg(
            F.max(event_time).alias("burst_end"),
            count("*").alias("change_count"),
            F.min(RADIUS).alias("min_radius"),
            F.max(RADIUS).alias("max_radius"),
        )
        .where(col("change_count") >= min_changes)
    )
