"""Revenue loss per reduction episode, using similar areas unreduced at the time as controls.

An area's hourly counterfactual revenue is the product of its baseline demand, its average order
value and its *peers'* ratio of actual to baseline demand in that hour. The peers are the unreduced
areas in its demand segment; their ratio is shrunk towards the network's when data is sparse.
Peers are aggregated to hourly totals, which avoids a pairwise join between areas.

The same estimate is computed for the area's unreduced hours, excluding the area from its own peers.
These leave-one-out residuals give the standard error, assuming independent hours. Local demand
surges that trigger a reduction are not captured, so they cause the loss to be underestimated.
"""

from datetime import datetime
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from reachline.estimates.demand import estimate_baseline_rates
from reachline.functions.clock import (
    HOUR,
    MICROS_PER_HOUR,
    elapsed_micros,
    hour_of_week,
    timestamp_literal,
    tick_start,
)
from reachline.functions.money import cents, cents_to_euros
from reachline.operators.as_of import add_prior_totals_at_instants
from reachline.operators.relational import lookup_join, union_by_name
from reachline.operators.spans import overlap_micros, overlapping_tick_range
from reachline.plans.hours import Calendar
from reachline.plans.mart import SALES_COLUMNS
from reachline.schemas import AMOUNT, AREA_ID, TIME_RECEIVED
from reachline.session import checkpoint, materialize

# Prior strength: the expected purchases at which a peer group and its fallback have equal weight.
_PEER_PRIOR = 50


def estimate_episode_losses(
    episodes: DataFrame,
    purchases: DataFrame,
    area_hours: DataFrame,
    segments: DataFrame,
    calendar: Calendar,
    confidence: float,
) -> DataFrame:
    """Return each episode's revenue over its exact span, estimated loss and confidence interval.

    The counterfactual and variance are prorated for partial hours. The loss applies only to the
    ``covered_share`` of the episode that overlaps ``area_hours``, and is 0 with no overlap. An
    ``is_open`` episode includes all later revenue, with coverage measured to the calendar's end.
    """
    episode_key = [AREA_ID, "episode_start", "episode_end"]
    span_cols = ("episode_start", "until")
    calendar_end = tick_start(lit(calendar.last + 1), HOUR)
    spans = checkpoint(
        episodes.select(
            *episode_key, coalesce("episode_end", calendar_end).alias("until")
        )
    )
    episode_hours = calendar.spread(spans, *overlapping_tick_range(*span_cols, HOUR))
    episode_hours = episode_hours.withColumn(
        "share", overlap_micros(*span_cols, "hour", HOUR) / MICROS_PER_HOUR
    )

    # Episode-level rows have a null hour, which `greatest` and `least` ignore.
    hour_start = tick_start("hour", HOUR)
    bounds = {
        "start": greatest("episode_start", hour_start),
        "end": least("episode_end", hour_start + HOUR, timestamp_literal(datetime.max)),
    }
    sales = purchases.select(AREA_ID, TIME_RECEIVED, cents(AMOUNT).alias("cents"))
    cumulative_sales = add_prior_totals_at_instants(
        union_by_name([spans, episode_hours]),
        bounds,
        sales,
        AREA_ID,
        TIME_RECEIVED,
        [purchases],
    )
    counterfactuals = _estimate_counterfactuals(
        area_hours, segments, episode_hours
    ).select(AREA_ID, "hour", "peer_areas", "counterfactual", "variance")

    is_covered = isnotnull("counterfactual")
    revenue_cents = expr("end.cents - start.cents")
    covered_micros = F.sum(when(is_covered, col("share"))) * MICROS_PER_HOUR
    lost_revenue = expr("sum(share * counterfactual)") - cents_to_euros(
        F.sum(when(is_covered, revenue_cents))
    )
    loss = col("revenue_loss")
    margin_of_error = NormalDist().inv_cdf((1 + confidence) / 2) * col("standard_error")
    return (
        cumulative_sales.join(counterfactuals.hint("merge"), [AREA_ID, "hour"], "left")
        .groupBy(*episode_key)
        .agg(
            isnull("episode_end").alias("is_open"),
            try_divide(covered_micros, F.max(elapsed_micros(*span_cols))).alias(
                "covered_share"
            ),
            F.min("peer_areas").alias("peer_areas"),
            cents_to_euros(F.sum(when(isnull("hour"), revenue_cents))).alias(
                "actual_revenue"
            ),
            lost_revenue.alias("revenue_loss"),
            expr("sqrt(sum(share * variance))").alias("standard_error"),
        )
        .fillna(0, ["covered_share", "peer_areas", "revenue_loss", "standard_error"])
        .withColumn("counterfactual_revenue", col("actual_revenue") + loss)
        .withColumns(
            {"loss_low": loss - margin_of_error, "loss_high": loss + margin_of_error}
        )
    )


def _estimate_counterfactuals(
    area_hours: DataFrame, segments: DataFrame, target_hours: DataFrame
) -> DataFrame:
    """Return ``revenue``, ``counterfactual`` and residual ``variance`` for each target area hour.

    The fit uses all area hours, but through aggregates, so that they are shuffled only once.
    """
    is_unreduced = col("reduced_micros") == 0
    area_hours = materialize(
        area_hours.select(AREA_ID, "hour", "reduced_micros", *SALES_COLUMNS)
    )
    rates = estimate_baseline_rates(area_hours, is_unreduced).join(
        segments.select(AREA_ID, "segment"), AREA_ID, "left"
    )
    join_keys = [AREA_ID, "slot"]
    slot = hour_of_week("hour").alias("slot")
    targets_by_slot = target_hours.groupBy(AREA_ID, slot).agg(
        collect_set("hour").alias("wanted")
    )
    enriched = materialize(
        area_hours.select("*", slot)
        .join(rates.fillna(-1, "segment").hint("merge"), join_keys)
        .join(targets_by_slot.hint("merge"), join_keys, "left")
        .withColumn("wanted", array_contains("wanted", col("hour")))
    ).withColumn("revenue", cents_to_euros("cents"))

    hour_window = Window.partitionBy("hour")
    peer_totals = (
        enriched.groupBy("hour", "segment")
        .agg(
            count_if(is_unreduced).alias("peer_areas"),
            F.sum(_zero_if_reduced("purchase_count")).alias("segment_sold"),
            F.sum(_zero_if_reduced("rate")).alias("segment_expected"),
        )
        .withColumn("network_sold", F.sum("segment_sold").over(hour_window))
        .withColumn("network_expected", F.sum("segment_expected").over(hour_window))
    )
    demand_index = lit(1.0)
    for level in ("network", "segment"):
        observed = col(f"{level}_sold") - _zero_if_reduced("purchase_count")
        expected = col(f"{level}_expected") - _zero_if_reduced("rate")
        demand_index = (observed + _PEER_PRIOR * demand_index) / (
            expected + _PEER_PRIOR
        )

    magnitude = F.abs("counterfactual")
    squared_error = F.pow(col("revenue") - col("counterfactual"), 2)
    avg_order_values = enriched.groupBy(AREA_ID).agg(
        _unreduced_ratio("revenue", "purchase_count").alias("per_order")
    )
    joined = lookup_join(
        lookup_join(enriched, peer_totals, ["hour", "segment"]),
        avg_order_values,
        [AREA_ID],
        sized_by=enriched,
    )
    estimates = joined.withColumn(
        "counterfactual", col("rate") * demand_index * col("per_order")
    )
    dispersions = estimates.groupBy(AREA_ID).agg(
        _unreduced_ratio(squared_error, magnitude).alias("dispersion")
    )
    target_estimates = lookup_join(
        estimates.where("wanted"), dispersions, [AREA_ID], sized_by=enriched
    )
    return target_estimates.withColumn("variance", magnitude * col("dispersion"))


def _zero_if_reduced(value: Column | str) -> Column:
    return when(col("reduced_micros") == 0, zeroifnull(value)).otherwise(0)


def _unreduced_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio of two sums over a group's unreduced hours, or 0 if it is undefined."""
    totals = [F.sum(_zero_if_reduced(value)) for value in (numerator, denominator)]
    return zeroifnull(try_divide(*totals))
