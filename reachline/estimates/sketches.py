"""Approximate quantiles and distinct counts using fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    percentile_approx,
)

from reachline.functions.clock import (
    DAY,
    MICROS_PER_MINUTE,
    day_tick_to_date,
    elapsed_micros,
    to_tick,
)
from reachline.operators.spans import spread
from reachline.schemas import (
    AREA_ID,
    TIME_DELIVERED,
    DISTANCE,
    PURCHASE_ID,
    TIME_RECEIVED,
)

# The rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
# 2**16 HyperLogLog registers give a standard error of 0.4%.
_HLL_LOG_REGISTERS = 16
# A KLL sketch of this size has a rank error of about 0.3%.
_KLL_SIZE = 1024


def estimate_distance_quantiles(
    purchases: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate the given percentiles of drop-off distance for each area."""
    probabilities = [percentile / 100 for percentile in percentiles]
    distances = percentile_approx(DISTANCE, probabilities, _PERCENTILE_ACCURACY)
    distance_by_percentile = map_from_arrays(lit(list(percentiles)), "distances")
    return (
        purchases.where(isnotnull(AREA_ID) & (col(DISTANCE) >= 0))
        .groupBy(AREA_ID)
        .agg(count("*").alias("purchase_count"), distances.alias("distances"))
        .select(
            "*",
            explode(distance_by_percentile).alias("percentile_rank", "distance_meters"),
        )
        .select(AREA_ID, "percentile_rank", "purchase_count", "distance_meters")
    )


def build_daily_sketches(purchase_rows: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of purchase and area IDs per day received."""

    def build_hll_sketch(name: str) -> Column:
        # The sketch skips empty strings, so add a prefix to ensure that empty IDs are counted.
        return hll_sketch_agg(concat(lit("#"), name), _HLL_LOG_REGISTERS)

    return (
        purchase_rows.dropna(subset=TIME_RECEIVED)
        .groupBy(col(TIME_RECEIVED).cast("date").alias("period_date"))
        .agg(
            count("*").alias("row_count"),
            build_hll_sketch(PURCHASE_ID).alias("purchases"),
            build_hll_sketch(AREA_ID).alias("areas"),
        )
    )


def estimate_rolling_distinct_counts(
    sketches: DataFrame, window_sizes: Sequence[int]
) -> DataFrame:
    """Estimate distinct counts from `build_daily_sketches` over each trailing window, in days."""
    windowed_sketches = sketches.withColumn(
        "window_days", explode(lit(list(window_sizes)))
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"distinct_{name}")
        for name in ("purchases", "areas")
    ]
    return (
        spread(windowed_sketches, lit(0), col("window_days") - 1, "age")
        .groupBy(date_add("period_date", "age").alias("period_date"), "window_days")
        .agg(
            F.sum("row_count").alias("row_count"),
            *estimates,
            F.min("age").alias("youngest"),
        )
        .where("youngest = 0")
        .drop("youngest")
    )


def estimate_rolling_delivery_times(
    purchases: DataFrame, window_days: int
) -> DataFrame:
    """Estimate p50 and p95 delivery times per area and day over the trailing ``window_days``."""
    minutes = elapsed_micros(TIME_RECEIVED, TIME_DELIVERED) / MICROS_PER_MINUTE
    daily_sketches = (
        purchases.where(
            isnotnull(AREA_ID) & (col(TIME_DELIVERED) >= col(TIME_RECEIVED))
        )
        .groupBy(AREA_ID, to_tick(TIME_RECEIVED, DAY).alias("day"))
        .agg(kll_sketch_agg_double(minutes, _KLL_SIZE).alias("times"))
    )
    return (
        spread(daily_sketches, lit(0), lit(window_days - 1), "age")
        .groupBy(
            AREA_ID, day_tick_to_date(col("day") + col("age")).alias("period_date")
        )
        .agg(
            kll_merge_agg_double("times", _KLL_SIZE).alias("times"),
            F.min("age").alias("age"),
        )
        .where("age = 0")
        .select(
            AREA_ID,
            "period_date",
            kll_sketch_get_n_double("times").alias("purchase_count"),
            kll_sketch_get_quantile_double("times", lit(0.5)).alias("p50_minutes"),
            kll_sketch_get_quantile_double("times", lit(0.95)).alias("p95_minutes"),
        )
    )
