"""The radius that best trades revenue against delivery time, per area and hour of the week.

An area's customers are divided into rings by distance. Serving a ring earns its revenue and costs
a price for every minute that its deliveries take. The recommended radius is the smallest one with
the greatest net value.

Every purchase with a distance counts, however far, slow or undelivered it is. Advice may exceed the
current default, but never the widest default that the area has had (without one, its widest
radius). Orders from beyond that belong to the outermost ring.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    max_by,
    struct,
    try_divide,
)

from reachline.estimates.delivery import (
    MAX_DELIVERY_METERS,
    DeliveryTimeModel,
    add_delivery_metrics,
    filter_plausible_deliveries,
)
from reachline.estimates.demand import estimate_baseline_rates
from reachline.functions.clock import HOUR, HOURS_PER_WEEK, to_tick
from reachline.functions.money import cents_to_euros
from reachline.operators.relational import Lookup
from reachline.plans.mart import sales_aggregates
from reachline.schemas import AREA_ID, DEFAULT_RADIUS, DISTANCE, RADIUS, TIME_RECEIVED
from reachline.session import get_shuffle_partitions

# The orders at which a ring's own average order weighs as much as that of its whole area, and the
# deliveries at which its own delay counts half.
_RING_PRIOR = 500
_DELAY_PRIOR = 20

_EXPECTED_METRIC_COLUMNS = [
    "expected_purchases",
    "expected_revenue",
    "revenue_given_up",
    "expected_delivery_minutes",
    "minutes_saved",
]


def recommend_radii(
    runs: DataFrame,
    purchases: DataFrame,
    area_hours: DataFrame,
    euros_per_minute: float,
    step_meters: int,
) -> DataFrame:
    """Per area of ``runs`` and hour of the week, the best radius and what to expect of it.

    An area without any order to go by (see ``has_orders``) is advised to keep its default or, if it
    has none, its radius. All its expectations are 0.
    """
    areas = Lookup(_get_offered_radii(runs), [AREA_ID])
    # The model gives the usual time by distance and hour; each ring adds its own mean delay.
    usual = DeliveryTimeModel.fit(filter_plausible_deliveries(purchases))
    is_normal = col("reduced_micros") == 0
    orders = areas.join(purchases.where(col(DISTANCE) >= 0), "inner")
    rings = _compute_ring_stats(
        orders, usual, area_hours.where(~is_normal), step_meters
    )
    # The rings will be multiplied by 168, so their tasks must not be merged for being small.
    rings = rings.repartition(get_shuffle_partitions(purchases.sparkSession), AREA_ID)
    choices = _select_radii(
        usual.predict(_explode_weekly_slots(rings)), euros_per_minute
    )
    rate = "nvl(rate, 0)"
    return (
        _explode_weekly_slots(areas.table)
        .join(choices.hint("merge"), [AREA_ID, "slot"], "left")
        .join(
            estimate_baseline_rates(area_hours, is_normal).hint("merge"),
            [AREA_ID, "slot"],
            "left",
        )
        .selectExpr(
            AREA_ID,
            "slot AS hour_of_week",
            "coalesce(best.radius, current_default, current_radius) AS recommended_radius",
            "current_default",
            "best IS NOT NULL AS has_orders",
            f"{rate} * best.orders AS expected_purchases",
            f"{rate} * best.revenue AS expected_revenue",
            f"{rate} * (widest.revenue - best.revenue) AS revenue_given_up",
            "best.minutes / best.orders AS expected_delivery_minutes",
            "widest.minutes / widest.orders - best.minutes / best.orders AS minutes_saved",
        )
        .fillna(0, _EXPECTED_METRIC_COLUMNS)
    )


def _get_offered_radii(runs: DataFrame) -> DataFrame:
    return runs.groupBy(AREA_ID).agg(
        max_by(DEFAULT_RADIUS, "run_start").alias("current_default"),
        max_by(RADIUS, "run_start").alias("current_radius"),
        coalesce(F.max(DEFAULT_RADIUS), F.max(RADIUS)).alias("widest_offered"),
    )


def _explode_weekly_slots(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("*", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS slot")


def _select_radii(timed_rings: DataFrame, euros_per_minute: float) -> DataFrame:
    """The ``best`` and the ``widest`` radius per area and slot, with figures per order placed."""

    def within_radius(per_order: Column | float) -> Column:
        inner_rings = Window.partitionBy(AREA_ID, "slot").orderBy("radius")
        return F.sum(col("order_share") * per_order).over(inner_rings)

    option = struct(
        "radius",
        within_radius(1.0).alias("orders"),
        within_radius(col("average_order")).alias("revenue"),
        within_radius(expr("greatest(predicted_minutes + delay, 0)")).alias("minutes"),
    )
    net_value = col("option.revenue") - euros_per_minute * col("option.minutes")
    return (
        timed_rings.withColumn("option", option)
        .groupBy(AREA_ID, "slot")
        .agg(
            max_by("option", struct(net_value, -col("radius"))).alias("best"),
            max_by("option", "radius").alias("widest"),
        )
    )


def _compute_ring_stats(
    orders: DataFrame,
    usual: DeliveryTimeModel,
    reduced_hours: DataFrame,
    step_meters: int,
) -> DataFrame:
    """Each ring's share of its area's orders, their mean value, and their ``delay`` over the usual.

    A reduction hides far orders, so shares come from the other hours if the area has any.
    """
    edge = greatest(ceil(col(DISTANCE) / step_meters), lit(1)) * step_meters
    radius = least(edge, "widest_offered").alias("radius")
    # The model is not stretched beyond the distances that it knows; the rest shows as delay.
    known_km = least("km", lit(MAX_DELIVERY_METERS / 1000))
    delay = expr("if(minutes >= 0, minutes - predicted_minutes, NULL)")
    totals = (
        usual.predict(add_delivery_metrics(orders).withColumn("km", known_km))
        .groupBy(AREA_ID, to_tick(TIME_RECEIVED, HOUR).alias("hour"), radius)
        .agg(
            *sales_aggregates(),
            F.sum("km").alias("km"),
            F.sum(delay).alias("delay"),
            F.count(delay).alias("deliveries"),
        )
        .join(
            reduced_hours.select(AREA_ID, "hour", "reduced_micros"),
            [AREA_ID, "hour"],
            "left",
        )
        .withColumn("unreduced", expr("if(reduced_micros IS NULL, purchase_count, 0)"))
    )
    measures = "purchase_count", "unreduced", "cents", "km", "delay", "deliveries"
    totals = totals.groupBy(AREA_ID, "radius").agg(
        *[F.sum(name).alias(name) for name in measures]
    )

    def share(count: str) -> Column:
        return try_divide(count, F.sum(count).over(area))

    count = col("purchase_count")
    revenue = cents_to_euros("cents")
    area = Window.partitionBy(AREA_ID)
    area_average = F.sum(revenue).over(area) / F.sum(count).over(area)
    return totals.select(
        AREA_ID,
        "radius",
        (col("km") / count).alias("km"),
        coalesce(share("unreduced"), share("purchase_count")).alias("order_share"),
        ((revenue + _RING_PRIOR * area_average) / (count + _RING_PRIOR)).alias(
            "average_order"
        ),
        expr(f"nvl(delay, 0) / (deliveries + {_DELAY_PRIOR})").alias("delay"),
    ).where("order_share > 0")
