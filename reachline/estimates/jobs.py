"""Estimation, forecasting and recommendation jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reachline.estimates import (
    baseline,
    causal,
    delivery,
    demand,
    effects,
    groups,
    policy,
    sketches,
)
from reachline.functions.clock import TimestampLike
from reachline.plans.facts import get_latest_purchases, sifted_purchases
from reachline.plans.hours import Calendar
from reachline.plans.mart import build_area_hours_from_raw
from reachline.plans.runs import episodes, build_log_history, build_runs_from_log
from reachline.schemas import AMOUNT, AREA_ID, LOADED_AT, PURCHASE_ID, TIME_RECEIVED
from reachline.session import checkpoint, materialize
from reachline.sources.raw import RawTables
from reachline.sources.store import get_output_table


def approx_distance_quantiles(
    spark: SparkSession, data_dir: str, ranks: Sequence[int] = (50, 80, 90, 95, 99)
) -> DataFrame:
    """Estimate delivery distance percentiles for each area to help set its radius."""
    purchases = get_latest_purchases(RawTables(spark, data_dir).purchases)
    return sketches.estimate_distance_quantiles(purchases, ranks)


def approx_rolling_distinct_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    windows: Sequence[int] = (1, 7, 28),
) -> DataFrame:
    """Estimate distinct purchase and area counts in the raw feed over rolling windows.

    Stores compact daily sketches and computes each window by merging only those sketches.
    """
    daily_sketches = sketches.build_daily_sketches(RawTables(spark, data_dir).purchases)
    stored_sketches = (
        get_output_table(spark, out_dir, "daily_purchase_summaries")
        .replace(daily_sketches)
        .read()
    )
    return sketches.estimate_rolling_distinct_counts(stored_sketches, windows)


def approx_rolling_delivery_times(
    spark: SparkSession, data_dir: str, window_days: int = 7
) -> DataFrame:
    """Estimate the rolling median and 95th percentile of delivery time per area."""
    purchases = get_latest_purchases(RawTables(spark, data_dir).purchases)
    return sketches.estimate_rolling_delivery_times(purchases, window_days)


def jointly_reduced_area_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify jointly managed areas from simultaneous radius cuts."""
    return groups.find_jointly_cut_groups(RawTables(spark, data_dir).radius_log)


def area_demand_segments(
    spark: SparkSession, data_dir: str, segments: int = 4, fewest_purchases: int = 50
) -> DataFrame:
    """Cluster areas by daily demand profile so that they can share a radius policy."""
    purchases = get_latest_purchases(RawTables(spark, data_dir).purchases)
    return groups.cluster_areas_by_demand(purchases, segments, fewest_purchases)


def adjusted_reduction_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost of a reduced hour, net of weekly seasonality and network-wide effects."""
    return effects.fit_two_way_fixed_effects(
        build_area_hours_from_raw(RawTables(spark, data_dir))
    )


def area_revenue_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress week-over-week changes in revenue on changes in reduced time for each area."""
    return effects.fit_weekly_sensitivity(
        build_area_hours_from_raw(RawTables(spark, data_dir))
    )


def unreduced_demand_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose baseline demand into an area level and an hour-of-week factor."""
    return baseline.fit_unreduced_baseline(
        build_area_hours_from_raw(RawTables(spark, data_dir))
    )


def lost_purchase_estimate(
    spark: SparkSession, data_dir: str, holdout_every: int = 5
) -> DataFrame:
    """Fit baseline demand on unreduced hours and estimate the purchases lost in reduced hours."""
    return demand.estimate_lost_purchases(
        build_area_hours_from_raw(RawTables(spark, data_dir)), holdout_every
    )


def hourly_demand_forecast(
    spark: SparkSession, data_dir: str, week_start: TimestampLike = "2024-03-25"
) -> DataFrame:
    """Forecast a week of hourly purchases per area, to plan capacity before a cut is needed."""
    purchases = get_latest_purchases(RawTables(spark, data_dir).purchases)
    return demand.forecast_demand(purchases, week_start)


def radius_cut_risk(
    spark: SparkSession, data_dir: str, week_start: TimestampLike = "2024-03-25"
) -> DataFrame:
    """Predict the probability of a radius cut per area for each hour of a week."""
    return demand.forecast_radius_cuts(
        build_log_history(RawTables(spark, data_dir).radius_log), week_start
    )


def delivery_time_model(
    spark: SparkSession, data_dir: str, train_until: TimestampLike = "2024-03-18"
) -> DataFrame:
    """Fit a delivery time model on distance, area and order time, then score later orders."""
    return delivery.backtest(
        get_latest_purchases(RawTables(spark, data_dir).purchases), train_until
    )


def episode_causal_loss(
    spark: SparkSession,
    data_dir: str,
    confidence: float = 0.95,
    segments: int = 4,
    fewest_purchases: int = 50,
) -> DataFrame:
    """Estimate each episode's revenue loss and confidence interval from similar unreduced areas."""
    raw = RawTables(spark, data_dir)
    purchases = materialize(
        sifted_purchases(raw.purchases).select(AREA_ID, TIME_RECEIVED, AMOUNT)
    )
    return causal.estimate_episode_losses(
        episodes(build_runs_from_log(raw.radius_log)),
        purchases,
        build_area_hours_from_raw(raw, purchases),
        groups.cluster_areas_by_demand(purchases, segments, fewest_purchases),
        Calendar.of(raw.hourly_periods),
        confidence,
    )


def radius_recommendation(
    spark: SparkSession,
    data_dir: str,
    euros_per_minute: float = 0.6,
    step_meters: int = 500,
) -> DataFrame:
    """Recommend a radius per area and hour of week, given the delivery cost per minute."""
    raw = RawTables(spark, data_dir)
    purchases = materialize(
        get_latest_purchases(raw.purchases).drop(PURCHASE_ID, LOADED_AT)
    )
    area_hours = checkpoint(build_area_hours_from_raw(raw, purchases))
    runs = build_runs_from_log(raw.radius_log).rows
    return policy.recommend_radii(
        runs, purchases, area_hours, euros_per_minute, step_meters
    )
