"""Delivery time model based on distance, area and order time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    map_from_entries,
    regr_sxx,
    regr_sxy,
    struct,
    zeroifnull,
)

from reachline.functions.clock import (
    HOUR,
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    MICROS_PER_MINUTE,
    TimestampLike,
    elapsed_micros,
    hour_of_week,
    timestamp_literal,
    to_tick,
)
from reachline.functions.vectors import array_literal
from reachline.operators.relational import lookup_join
from reachline.schemas import (
    AREA_ID,
    TIME_DELIVERED,
    DISTANCE,
    PURCHASE_ID,
    TIME_RECEIVED,
)
from reachline.session import checkpoint, materialize

# Deliveries that exceed these limits are treated as recording errors.
MAX_DELIVERY_METERS = 20_000
MAX_DELIVERY_MINUTES = 180

# Prior strengths: the amount of data at which a term's own estimate and its default weigh equally.
# Measured in deliveries for the three offsets, and in summed squared km deviations for area pace.
_SLOT_PRIOR = 20
_AREA_PRIOR = 2
_AREA_HOUR_PRIOR = 30
_PACE_PRIOR = 200


def add_delivery_metrics(purchases: DataFrame) -> DataFrame:
    """Add distance (``km``), delivery time (``minutes``) and hour of week (``slot``)."""
    return purchases.withColumns(
        {
            "km": col(DISTANCE) / 1000,
            "minutes": elapsed_micros(TIME_RECEIVED, TIME_DELIVERED)
            / MICROS_PER_MINUTE,
            "slot": hour_of_week(to_tick(TIME_RECEIVED, HOUR)),
        }
    )


def filter_plausible_deliveries(purchases: DataFrame) -> DataFrame:
    """Apply `add_delivery_metrics` and keep rows with an area and in-range distance and time."""
    return add_delivery_metrics(purchases).where(
        isnotnull(AREA_ID)
        & col(DISTANCE).between(0, MAX_DELIVERY_METERS)
        & col("minutes").between(0, MAX_DELIVERY_MINUTES)
    )


@dataclass(frozen=True)
class DeliveryTimeModel:
    """Linear model: minutes = hour-of-week base + pace * km + area and area-hour offsets.

    All terms are fitted from a single aggregation of the deliveries. Unseen areas fall back to
    the network-wide pace with no offsets.
    """

    pace: float
    base_minutes: list[float]
    areas: DataFrame

    @classmethod
    def fit(cls, deliveries: DataFrame) -> DeliveryTimeModel:
        """Fit the model to the output of `filter_plausible_deliveries`."""
        area_slot_stats = checkpoint(
            deliveries.groupBy(AREA_ID, "slot").agg(
                count("*").alias("n"),
                F.sum("km").alias("km"),
                F.sum("minutes").alias("minutes"),
                regr_sxx("minutes", "km").alias("sxx"),
                regr_sxy("minutes", "km").alias("sxy"),
            )
        )
        totals = np.zeros((5, HOURS_PER_WEEK))
        for slot, *sums in (
            area_slot_stats.groupBy("slot")
            .sum("n", "km", "minutes", "sxx", "sxy")
            .collect()
        ):
            totals[:, slot] = sums
        n, km, minutes, sxx, sxy = totals
        pace = float(sxy.sum() / sxx.sum()) if sxx.any() else 0.0
        overhead = minutes - pace * km
        mean_overhead = overhead.sum() / max(n.sum(), 1)
        base_minutes = (
            (overhead + _SLOT_PRIOR * mean_overhead) / (n + _SLOT_PRIOR)
        ).tolist()
        return cls(
            pace, base_minutes, _fit_area_terms(area_slot_stats, pace, base_minutes)
        )

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``. Requires the area ID, ``km`` and ``slot`` columns."""
        minutes = (
            array_literal(self.base_minutes)[col("slot")]
            + coalesce("pace", lit(self.pace)) * col("km")
            + zeroifnull("area_offset")
            + zeroifnull(col("hour_offsets")[col("slot") % HOURS_PER_DAY])
        )
        predicted = greatest(minutes, lit(0.0)).alias("predicted_minutes")
        return lookup_join(orders, self.areas, [AREA_ID]).select(
            *orders.columns, predicted
        )


def _fit_area_terms(
    area_slot_stats: DataFrame, pace: float, base_minutes: list[float]
) -> DataFrame:
    def sum_over_area(value: Column | str) -> Column:
        return F.sum(value).over(Window.partitionBy(AREA_ID))

    base = array_literal(base_minutes)[col("slot")]
    hour_offset = expr(
        f"sum(residual - n * area_offset) / (sum(n) + {_AREA_HOUR_PRIOR})"
    )
    hour_offsets = map_from_entries(collect_list(struct("hour_of_day", "hour_offset")))
    area_pace = (sum_over_area("sxy") + _PACE_PRIOR * pace) / (
        sum_over_area("sxx") + _PACE_PRIOR
    )
    return (
        area_slot_stats.withColumn("pace", area_pace)
        .withColumn("residual", expr("minutes - pace * km") - base * col("n"))
        .withColumn(
            "area_offset",
            sum_over_area("residual") / (sum_over_area("n") + _AREA_PRIOR),
        )
        .groupBy(
            AREA_ID,
            "pace",
            "area_offset",
            (col("slot") % HOURS_PER_DAY).alias("hour_of_day"),
        )
        .agg(hour_offset.alias("hour_offset"))
        .groupBy(AREA_ID, "pace", "area_offset")
        .agg(hour_offsets.alias("hour_offsets"))
    )


def backtest(purchases: DataFrame, train_until: TimestampLike) -> DataFrame:
    """Train on deliveries ordered before ``train_until`` and predict the remaining ones."""
    columns = [PURCHASE_ID, AREA_ID, TIME_RECEIVED, "km", "minutes", "slot"]
    deliveries = materialize(filter_plausible_deliveries(purchases).select(*columns))
    is_training = col(TIME_RECEIVED) < timestamp_literal(train_until)
    model = DeliveryTimeModel.fit(deliveries.where(is_training))
    return model.predict(deliveries.where(~is_training)).selectExpr(
        PURCHASE_ID, "minutes AS actual_minutes", "predicted_minutes"
    )
