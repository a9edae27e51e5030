"""Revenue reports based only on purchases. All expect deduplicated input, one row per purchase."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    when,
    zeroifnull,
)

from reachline.functions.clock import (
    HOUR,
    HOURS_PER_WEEK,
    month_start,
    tick_start,
    to_tick,
    integer_divide,
)
from reachline.functions.money import cents, cents_to_euros
from reachline.operators.spans import spread
from reachline.plans.mart import (
    SALES_COLUMNS,
    hourly_sales,
    sales_aggregates,
    with_prior_week,
)
from reachline.schemas import (
    AMOUNT,
    AREA_ID,
    TIME_DELIVERED,
    DISTANCE,
    PERIOD_START,
    TIME_RECEIVED,
)


def compute_revenue_beyond_radii(
    purchases: DataFrame, step_meters: int, max_meters: int
) -> DataFrame:
    """Aggregate each area's sales with a drop-off distance beyond each candidate radius."""
    candidate_count = max_meters // step_meters
    radii_exceeded = integer_divide(greatest(col(DISTANCE) - 1, lit(0)), step_meters)
    distance_buckets = (
        purchases.where(isnotnull(AREA_ID) & (col(DISTANCE) >= 0))
        .groupBy(
            AREA_ID, least(radii_exceeded, lit(candidate_count)).alias("radii_exceeded")
        )
        .agg(*sales_aggregates())
    )

    def sum_beyond_radius(measure: str) -> Column:
        return F.sum(
            when(expr("candidate <= radii_exceeded"), col(measure)).otherwise(0)
        )

    return (
        spread(distance_buckets, lit(1), lit(candidate_count), "candidate")
        .groupBy(AREA_ID, (col("candidate") * step_meters).alias("candidate_radius"))
        .agg(
            sum_beyond_radius("purchase_count").alias("purchases_beyond"),
            cents_to_euros(sum_beyond_radius("cents")).alias("revenue_beyond"),
            (sum_beyond_radius("purchase_count") / F.sum("purchase_count")).alias(
                "purchase_share"
            ),
        )
    )


def compute_hourly_recognized_revenue(
    purchases: DataFrame, periods: DataFrame
) -> DataFrame:
    """Aggregate sales by area and calendar hour of delivery, with week-over-week changes."""
    hours = periods.select(to_tick(PERIOD_START, HOUR).alias("hour"))
    shifted_hours = hours.selectExpr(
        f"hour + {HOURS_PER_WEEK} AS hour", "true AS has_prior_hour"
    )
    sales = with_prior_week(hourly_sales(purchases, TIME_DELIVERED), SALES_COLUMNS)

    def compute_wow_change(measure: str) -> Column:
        return when(
            col("has_prior_hour"), col(measure) - zeroifnull(f"prior.{measure}")
        )

    return sales.join(hours.join(shifted_hours, "hour", "left"), "hour").select(
        AREA_ID,
        tick_start("hour", HOUR).alias(PERIOD_START),
        cents_to_euros("cents").alias("revenue"),
        "purchase_count",
        cents_to_euros(compute_wow_change("cents")).alias("revenue_wow_variation"),
        compute_wow_change("purchase_count").alias("purchase_count_wow_variation"),
    )


def build_recognition_bridge(purchases: DataFrame) -> DataFrame:
    """Reconcile the opening and closing balances of undelivered orders per area and month."""
    recognized_at = when(
        isnotnull(TIME_DELIVERED), greatest(TIME_RECEIVED, TIME_DELIVERED)
    )
    monthly_totals = (
        purchases.dropna(subset=[AREA_ID, TIME_RECEIVED])
        .select(
            AREA_ID,
            cents(AMOUNT).alias("cents"),
            month_start(TIME_RECEIVED).alias("taken_in"),
            month_start(recognized_at).alias("recognized_in"),
        )
        .selectExpr(
            AREA_ID,
            """stack(2, taken_in, cents, NULL, recognized_in, NULL, cents)
               AS (month_start, intake, recognized)""",
        )
        .dropna(subset="month_start")
        .groupBy(AREA_ID, "month_start")
        .agg(
            *[zeroifnull(F.sum(name)).alias(name) for name in ("intake", "recognized")]
        )
    )
    net_change = col("intake") - col("recognized")
    closing_balance = F.sum(net_change).over(
        Window.partitionBy(AREA_ID).orderBy("month_start")
    )
    return monthly_totals.select(
        AREA_ID,
        "month_start",
        cents_to_euros(closing_balance - net_change).alias("opening_balance"),
        cents_to_euros("intake").alias("intake_revenue"),
        cents_to_euros("recognized").alias("recognized_revenue"),
        cents_to_euros(closing_balance).alias("closing_balance"),
    )
