"""Rollups of the corrected area-hour mart (see `reachline.plans.mart`).

The input has at most one row per area and calendar hour, which limits window partition skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    expr,
    grouping_id,
    isnotnull,
    sort_array,
    when,
)

from reachline.functions.clock import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    MICROS_PER_HOUR,
    day_tick_to_date,
    hour_of_week,
    integer_divide,
)
from reachline.functions.money import cents_to_euros
from reachline.schemas import AREA_ID


def build_hour_of_week_profile(area_hours: DataFrame) -> DataFrame:
    """Compute reduction frequency and mean revenue (reduced vs. normal) by area and hour of week."""
    is_reduced = col("reduced_micros") > 0
    amount = col("cents").cast("double")
    weekday = integer_divide(hour_of_week("hour"), HOURS_PER_DAY) + 1
    return area_hours.groupBy(
        AREA_ID,
        weekday.cast("int").alias("iso_weekday"),
        (hour_of_week("hour") % HOURS_PER_DAY).alias("hour_of_day"),
    ).agg(
        count("*").alias("hour_count"),
        count_if(is_reduced).alias("reduced_hour_count"),
        (avg("reduced_micros") / MICROS_PER_HOUR).alias("reduced_share"),
        cents_to_euros(avg(when(is_reduced, amount))).alias("mean_revenue_reduced"),
        cents_to_euros(avg(when(~is_reduced, amount))).alias("mean_revenue_normal"),
    )


def build_weekly_cube(area_hours: DataFrame) -> DataFrame:
    """Build a cube of totals over area and week, with week-over-week changes."""
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("cents", "purchase_count", "reduced_micros")
    ]
    cube = (
        area_hours.groupBy(
            AREA_ID, integer_divide("hour", HOURS_PER_WEEK).alias("week")
        )
        .agg(count("*").alias("hour_count"), *sum_exprs)
        .withColumn("reduced_micros", col("reduced_micros").cast("decimal(19,0)"))
        .cube(AREA_ID, "week")
        .agg(
            F.sum("hour_count").alias("hour_count"),
            *sum_exprs,
            grouping_id().alias("level")
        )
    )
    prior_week_window = (
        Window.partitionBy("level", AREA_ID).orderBy("week").rangeBetween(-1, -1)
    )

    def compute_wow_change(measure: str) -> Column:
        return when(
            isnotnull("week"), col(measure) - F.max(measure).over(prior_week_window)
        )

    return cube.select(
        expr("array('area_week', 'area', 'week', 'total')[level]").alias("grain"),
        AREA_ID,
        day_tick_to_date(col("week") * 7).alias("week_start"),
        "hour_count",
        cents_to_euros("cents").alias("revenue"),
        "purchase_count",
        (col("reduced_micros").cast("double") / MICROS_PER_HOUR).alias(
            "reduction_hours"
        ),
        cents_to_euros(compute_wow_change("cents")).alias("revenue_wow_variation"),
        compute_wow_change("purchase_count").alias("purchase_count_wow_variation"),
    )


def detect_revenue_drops(area_hours: DataFrame) -> DataFrame:
    """Find days with revenue below half the area's same-weekday median over the prior four weeks."""
    daily_totals = area_hours.groupBy(
        AREA_ID, integer_divide("hour", HOURS_PER_DAY).alias("day")
    ).agg(
        F.sum("cents").alias("cents"), F.sum("reduced_micros").alias("reduced_micros")
    )
    baseline_window = (
        Window.partitionBy(AREA_ID, col("day") % 7).orderBy("day").rangeBetween(-28, -7)
    )
    # Double the median to keep it an integer; Spark rounds when comparing high-precision decimals.
    doubled_median = expr("if(size(earlier) = 4, earlier[1] + earlier[2], NULL)")
    return (
        daily_totals.withColumn(
            "earlier", sort_array(collect_list("cents").over(baseline_window))
        )
        .withColumn("twice", doubled_median)
        .where("twice > 0 AND 4 * cents < twice")
        .select(
            AREA_ID,
            day_tick_to_date("day").alias("period_date"),
            cents_to_euros("cents").alias("revenue"),
            (cents_to_euros("twice") / 2).alias("baseline_revenue"),
            (cents_to_euros("twice - 2 * cents") / 2).alias("shortfall"),
            (col("reduced_micros") / MICROS_PER_HOUR).alias("reduction_hours"),
        )
    )
