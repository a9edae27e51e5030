"""Hour-of-week rates of purchases or radius cuts per area, and forecasts based on them.

Each area starts from the network-wide rate for each hour of the week. Its own counts then update
that rate in stages, each a gamma-Poisson posterior mean: high-volume areas get their own pattern,
while low-volume areas are shrunk towards the network's.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    dayofmonth,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
)

from reachline.functions.clock import (
    DAYS_PER_WEEK,
    HOUR,
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    TimestampLike,
    hour_of_week,
    timestamp_literal,
    tick_start,
    to_tick,
    integer_divide,
)
from reachline.functions.vectors import array_literal
from reachline.operators.history import History
from reachline.plans.mart import hourly_sales
from reachline.schemas import AREA_ID, EVENT_TIME, PERIOD_START, RADIUS
from reachline.session import checkpoint

# Each level is (grouping expressions within an area, prior strength). The prior strength is the
# number of observations at which the area's own counts and the current rate have equal weight.
_CORRECTION_LEVELS = (
    ([], 1),
    ([f"slot % {HOURS_PER_DAY}"], 5),
    ([f"slot DIV {HOURS_PER_DAY}"], 100),
    (["slot"], 100),
)
_NETWORK_PRIOR = 50
_RECENT_PRIOR = 100
# Exponential decay for an area's current level: each week's weight relative to the following week.
_WEEKLY_DECAY = 0.7


def estimate_weekly_rates(area_slots: DataFrame) -> DataFrame:
    """Add the hourly ``rate``, given area, ``slot`` (hour of week), ``hours`` and ``observed``."""
    area_slots = checkpoint(area_slots)
    rates = area_slots.withColumn(
        "rate", array_literal(_estimate_network_rates(area_slots))[col("slot")]
    )
    for group_exprs, prior in _CORRECTION_LEVELS:
        rates = rates.withColumn(
            "rate", _corrected_rate("observed", "hours", group_exprs, prior)
        )
    return rates


def estimate_baseline_rates(area_hours: DataFrame, is_baseline: Column) -> DataFrame:
    """Fit purchase rates with `estimate_weekly_rates`, using only rows matching ``is_baseline``."""
    area_slots = area_hours.groupBy(AREA_ID, hour_of_week("hour").alias("slot")).agg(
        count_if(is_baseline).alias("hours"),
        F.sum(when(is_baseline, col("purchase_count")).otherwise(0)).alias("observed"),
    )
    return estimate_weekly_rates(area_slots).select(AREA_ID, "slot", "rate")


def estimate_lost_purchases(area_hours: DataFrame, holdout_every: int) -> DataFrame:
    """Compare baseline demand with actual purchases for each reduced hour.

    Unreduced hours on every ``holdout_every``-th day of the month are held out from training and
    included in the output, so that the baseline's accuracy can be evaluated.
    """
    hour_start = tick_start("hour", HOUR)
    role = when(col("reduced_micros") > 0, "reduced")
    role = role.when(dayofmonth(hour_start) % holdout_every == 0, "holdout")
    tagged_hours = checkpoint(
        area_hours.select(AREA_ID, "hour", role.alias("row_role"), "purchase_count")
    )
    return (
        tagged_hours.dropna(subset="row_role")
        .withColumn("slot", hour_of_week("hour"))
        .join(
            estimate_baseline_rates(tagged_hours, isnull("row_role")), [AREA_ID, "slot"]
        )
        .select(
            AREA_ID,
            hour_start.alias(PERIOD_START),
            "row_role",
            "purchase_count",
            col("rate").alias("expected_count"),
            (col("rate") - col("purchase_count")).alias("lost_count"),
        )
    )


def forecast_demand(purchases: DataFrame, week_start: TimestampLike) -> DataFrame:
    """Return predicted and actual purchases per area for the 168 hours from ``week_start``."""
    counts = hourly_sales(purchases).withColumnRenamed("purchase_count", "observed")
    return _forecast_week(counts, week_start).selectExpr(
        AREA_ID, PERIOD_START, "actual AS actual_count", "rate AS predicted_count"
    )


def forecast_radius_cuts(events: History, week_start: TimestampLike) -> DataFrame:
    """Return the cut probability and outcome per area for the 168 hours from ``week_start``."""
    has_cut = count_if(col(RADIUS) < col("previous_radius")) > 0
    events_by_hour = events.rows.groupBy(
        AREA_ID, to_tick(EVENT_TIME, HOUR).alias("hour")
    )
    return _forecast_week(
        events_by_hour.agg(has_cut.cast("int").alias("observed")), week_start
    ).selectExpr(
        AREA_ID,
        PERIOD_START,
        "actual > 0 AS was_cut",
        "least(rate, 1) AS cut_probability",
    )


def _forecast_week(counts: DataFrame, week_start: TimestampLike) -> DataFrame:
    """Return each known area's hourly ``rate`` and ``actual`` count for the forecast week.

    Rates are fitted on earlier hours only. An area's history starts at its first row and counts as
    at least one week. Seasonality uses the full history; the level gives recent weeks more weight.
    """
    first_hour = to_tick(timestamp_literal(week_start), HOUR)
    hour, observed = col("hour"), col("observed")
    weight = F.pow(_WEEKLY_DECAY, integer_divide(first_hour - 1 - hour, HOURS_PER_WEEK))
    slot_totals = struct(
        F.sum(when(hour < first_hour, observed)).alias("observed"),
        F.sum(when(hour < first_hour, observed * weight)).alias("recently_observed"),
        F.sum(when(hour >= first_hour, observed)).alias("actual"),
    )
    areas = (
        counts.where(hour < first_hour + HOURS_PER_WEEK)
        .groupBy(AREA_ID, hour_of_week(hour).alias("slot"))
        .agg(slot_totals.alias("tallies"), F.min(hour).alias("known_from"))
        .groupBy(AREA_ID)
        .agg(
            map_from_entries(collect_list(struct("slot", "tallies"))).alias("by_slot"),
            F.min("known_from").alias("known_from"),
        )
        .where(col("known_from") < first_hour)
    )
    weeks_observed = greatest(
        integer_divide(hour - col("known_from"), HOURS_PER_WEEK), lit(1)
    )
    area_slots = (
        areas.withColumn(
            "hour", explode(sequence(first_hour, first_hour + HOURS_PER_WEEK - 1))
        )
        .withColumns({"slot": hour_of_week(hour), "hours": weeks_observed})
        .withColumn("tallies", expr("by_slot[slot]"))
        .select(AREA_ID, "hour", "slot", "hours", "tallies.*")
        .fillna(0)
        .withColumn(
            "recent_hours", (1 - F.pow(_WEEKLY_DECAY, "hours")) / (1 - _WEEKLY_DECAY)
        )
    )
    current_rate = _corrected_rate(
        "recently_observed", "recent_hours", [], _RECENT_PRIOR
    )
    return estimate_weekly_rates(area_slots).select(
        AREA_ID,
        tick_start(hour, HOUR).alias(PERIOD_START),
        "actual",
        current_rate.alias("rate"),
    )


def _corrected_rate(
    observed_col: str, hours_col: str, group_exprs: list[str], prior: float
) -> Column:
    window = Window.partitionBy(AREA_ID, *map(expr, group_exprs))
    expected = F.sum(col("rate") * col(hours_col)).over(window)
    return col("rate") * (F.sum(observed_col).over(window) + prior) / (expected + prior)


def _estimate_network_rates(area_slots: DataFrame) -> list[float]:
    """Estimate hour-of-week rates, shrunk towards a product of weekday and hour-of-day factors."""
    observed, hours = np.zeros((2, DAYS_PER_WEEK, HOURS_PER_DAY))
    for slot, *totals in area_slots.groupBy("slot").sum("observed", "hours").collect():
        observed.flat[slot], hours.flat[slot] = totals
    rates = np.full(hours.shape, observed.sum() / max(hours.sum(), 1))
    for axes, prior in (((0,), 1), ((1,), 1), ((), _NETWORK_PRIOR)):
        expected = (rates * hours).sum(axes, keepdims=True)
        rates *= (observed.sum(axes, keepdims=True) + prior) / (expected + prior)
    return rates.ravel().tolist()
