"""Reporting jobs for delivery radii, radius reductions and sales."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from reachline.functions.clock import MICROS_PER_HOUR, TimestampLike, elapsed_micros
from reachline.plans.facts import get_latest_purchases
from reachline.plans.mart import build_area_hours_from_raw
from reachline.plans.runs import episodes, build_log_history, build_runs_from_log
from reachline.reports import network, orders, radii, revenue, rollups
from reachline.schemas import AREA_ID, DEFAULT_RADIUS
from reachline.sources.raw import RawTables


def radius_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each area's constant-radius intervals and their durations."""
    return radii.get_run_intervals(
        build_runs_from_log(RawTables(spark, data_dir).radius_log)
    )


def radius_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail showing each event's run, default radius and resulting reduction flag."""
    return radii.build_event_audit_trail(
        build_log_history(RawTables(spark, data_dir).radius_log)
    )


def current_area_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's latest radius, when it took effect and whether it is a reduction."""
    return radii.get_current_area_states(
        build_runs_from_log(RawTables(spark, data_dir).radius_log)
    )


def default_radius_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per change in an area's default radius."""
    return radii.default_changes(
        build_runs_from_log(RawTables(spark, data_dir).radius_log)
    )


def pending_default_promotions(
    spark: SparkSession,
    data_dir: str,
    as_of: TimestampLike = "2024-04-01",
    near_minutes: int = 1200,
) -> DataFrame:
    """Find areas whose radius is about to become the default, so they can be refreshed first."""
    return radii.find_pending_promotions(
        RawTables(spark, data_dir).radius_log, as_of, near_minutes
    )


def run_length_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each area's run durations for radii below, at and above the default."""
    return radii.summarize_run_lengths(
        build_runs_from_log(RawTables(spark, data_dir).radius_log)
    )


def daily_radius_coverage(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = "2024-04-01"
) -> DataFrame:
    """Compute each area's daily time-weighted radius and hours below and above the default."""
    return radii.compute_daily_coverage(
        build_runs_from_log(RawTables(spark, data_dir).radius_log), as_of
    )


def default_threshold_sensitivity(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[int] = (360, 720, 1440, 2880, 10080),
) -> DataFrame:
    """Compare defaults and reduced time under alternatives (in minutes) to the 24-hour threshold."""
    events = build_log_history(RawTables(spark, data_dir).radius_log)
    return radii.compute_threshold_sensitivity(events, thresholds)


def radius_flapping_bursts(
    spark: SparkSession, data_dir: str, max_gap_seconds: int = 120, min_changes: int = 4
) -> DataFrame:
    """Detect bursts of rapid radius changes that are not visible at hourly granularity."""
    events = build_log_history(RawTables(spark, data_dir).radius_log)
    return radii.detect_flapping_bursts(
        events, timedelta(seconds=max_gap_seconds), min_changes
    )


def reduction_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive reduced runs into episodes with their duration and minimum radius."""
    duration_hours = elapsed_micros("episode_start", "episode_end") / MICROS_PER_HOUR
    return episodes(build_runs_from_log(RawTables(spark, data_dir).radius_log)).select(
        AREA_ID,
        "episode_start",
        "episode_end",
        duration_hours.alias("duration_hours"),
        DEFAULT_RADIUS,
        "min_radius",
        "run_count",
    )


def concurrent_reductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrently reduced areas across the network for each hour."""
    raw = RawTables(spark, data_dir)
    return network.count_concurrent_reductions(raw.radius_log, raw.hourly_periods)


def top_reduced_areas(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Rank the areas that spent the most time below their default radius in each month."""
    return network.rank_reduced_areas(
        build_runs_from_log(RawTables(spark, data_dir).radius_log), top_n
    )


def reduction_survival(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = "2024-04-01"
) -> DataFrame:
    """Estimate the probability that a reduction is still active after a given number of minutes."""
    return network.compute_survival_curve(
        episodes(build_runs_from_log(RawTables(spark, data_dir).radius_log)), as_of
    )


def purchases_with_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each purchase with the radius and default in effect when it was received."""
    raw = RawTables(spark, data_dir)
    return orders.get_radius_at_purchase(raw.radius_log, raw.purchases)


def delivery_time_by_reduction_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delivery times by reduction depth (none, mild or deep) and hour of day."""
    raw = RawTables(spark, data_dir)
    return orders.summarize_delivery_times_by_depth(raw.radius_log, raw.purchases)


def open_orders_at_radius_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open orders at each radius change and orders received in the preceding hour."""
    raw = RawTables(spark, data_dir)
    return orders.compute_order_load_at_changes(raw.radius_log, raw.purchases)


def episode_revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales during each reduction episode with the same interval one week earlier."""
    raw = RawTables(spark, data_dir)
    return orders.compare_episode_sales(raw.radius_log, raw.purchases)


def default_change_impact(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Compare an area's sales in the days before and after each change in its default radius."""
    raw = RawTables(spark, data_dir)
    return orders.compare_sales_around_default_changes(
        raw.radius_log, raw.purchases, timedelta(days=days)
    )


def reduction_event_study(
    spark: SparkSession,
    data_dir: str,
    max_offset_minutes: int = 180,
    step_minutes: int = 15,
) -> DataFrame:
    """Count orders around the starts and ends of reductions, with the prior week as a baseline."""
    raw = RawTables(spark, data_dir)
    return orders.compute_event_study(
        raw.radius_log, raw.purchases, max_offset_minutes, step_minutes
    )


def revenue_at_risk_by_radius(
    spark: SparkSession, data_dir: str, step_meters: int = 500, max_meters: int = 8000
) -> DataFrame:
    """Compute each area's purchase count and revenue beyond each candidate radius."""
    purchases = get_latest_purchases(RawTables(spark, data_dir).purchases)
    return revenue.compute_revenue_beyond_radii(purchases, step_meters, max_meters)


def hourly_recognized_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly revenue by delivery time (the accounting view) with week-over-week changes."""
    raw = RawTables(spark, data_dir)
    return revenue.compute_hourly_recognized_revenue(
        get_latest_purchases(raw.purchases), raw.hourly_periods
    )


def revenue_recognition_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order intake with delivered revenue per area and month."""
    return revenue.build_recognition_bridge(
        get_latest_purchases(RawTables(spark, data_dir).purchases)
    )


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each area's reduction frequency and mean revenue by hour of week."""
    return rollups.build_hour_of_week_profile(
        build_area_hours_from_raw(RawTables(spark, data_dir))
    )


def weekly_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the corrected mart to week, area and network level, with week-over-week changes."""
    return rollups.build_weekly_cube(
        build_area_hours_from_raw(RawTables(spark, data_dir))
    )


def daily_revenue_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when an area's revenue fell far below baseline, along with its reduced hours."""
    return rollups.detect_revenue_drops(
        build_area_hours_from_raw(RawTables(spark, data_dir))
    )
