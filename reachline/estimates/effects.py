"""Least-squares estimates of the effect of reduced time on sales, using corrected area hours."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    when,
    zeroifnull,
)

from reachline.functions.clock import MICROS_PER_HOUR, hour_of_week
from reachline.functions.money import cents_to_euros
from reachline.plans.mart import with_prior_week
from reachline.schemas import AREA_ID

# The effect is unidentified if the residual share of variation in reduced time is below this value.
_NEGLIGIBLE_SHARE = 1e-10


def fit_weekly_sensitivity(area_hours: DataFrame) -> DataFrame:
    """Regress week-over-week changes in revenue on changes in reduced hours for each area."""
    changes = with_prior_week(area_hours, ["cents", "reduced_micros"]).select(
        AREA_ID,
        (expr("reduced_micros - prior.reduced_micros") / MICROS_PER_HOUR).alias("x"),
        cents_to_euros(expr("cents - prior.cents")).alias("y"),
    )
    x_varies = F.min("x") < F.max("x")
    y_varies = F.min("y") < F.max("y")
    return (
        changes.dropna()
        .groupBy(AREA_ID)
        .agg(
            count("*").alias("hour_count"),
            when(x_varies, regr_slope("y", "x")).alias("slope"),
            when(x_varies, regr_intercept("y", "x")).alias("intercept"),
            when(x_varies & y_varies, regr_r2("y", "x")).alias("r_squared"),
        )
    )


def fit_two_way_fixed_effects(area_hours: DataFrame) -> DataFrame:
    """Estimate the effect of a reduced hour, with (area, hour of week) and hour fixed effects.

    Both fixed effects are nested within hour of week, so the fit decomposes into 168 area-by-week
    panels. Demeaning by area removes the area effect. Each panel then reduces to a linear system
    with one unknown per week, which is solved directly rather than iteratively.
    Like the mart, this assumes each area has every calendar hour between its first and last.
    """
    series_window = Window.partitionBy(AREA_ID, "slot")

    def demean(measure: str) -> Column:
        value = col(measure).cast("double")
        return value - avg(value).over(series_window)

    is_series_start = col("hour") == F.min("hour").over(series_window)
    demeaned = area_hours.withColumn("slot", hour_of_week("hour")).select(
        "slot",
        "hour",
        when(is_series_start, F.max("hour").over(series_window)).alias("series_end"),
        (demean("reduced_micros") / MICROS_PER_HOUR).alias("reduced"),
        cents_to_euros(demean("cents")).alias("revenue"),
        demean("purchase_count").alias("purchase_count"),
    )
    measures = ["reduced", "revenue", "purchase_count"]
    moments = demeaned.groupBy("slot", "hour", "series_end").agg(
        count("*").alias("rows"),
        array(*[F.sum(name) for name in measures]).alias("sums"),
        array(*[F.sum(col("reduced") * col(name)) for name in measures]).alias(
            "products"
        ),
    )
    schema = ", ".join(
        ["rows long", *[f"{name} double" for name in ("within", *measures)]]
    )
    panels = moments.groupBy("slot").applyInArrow(_make_panel_solver(measures), schema)

    is_identified = F.sum("reduced") > _NEGLIGIBLE_SHARE * F.sum("within")
    effects = [
        struct(
            lit(name).alias("measure_name"),
            when(is_identified, F.sum(name) / F.sum("reduced")).alias(
                "effect_per_reduced_hour"
            ),
            zeroifnull(F.sum("rows")).alias("row_count"),
        )
        for name in measures[1:]
    ]
    return panels.agg(array(*effects).alias("effects")).select(inline("effects"))


def _make_panel_solver(measures: list[str]) -> Callable[[pa.Table], pa.Table]:
    """Return a solver closure, serialized by value so executors need not import this package."""

    def remove_week_effects(moments: pa.Table) -> pa.Table:
        """Return a panel's cross products with reduced time after partialling out week effects."""
        hours, week_idx = np.unique(moments["hour"], return_inverse=True)
        row_counts = moments["rows"].to_numpy()
        series_end = moments["series_end"].to_numpy()
        is_start = ~np.isnan(series_end)
        first_week = week_idx[is_start]
        last_week = np.searchsorted(hours, series_end[is_start])

        # overlap[i, j] sums 1 / length over the series that cover both week i and week j.
        span_weights = np.zeros((len(hours), len(hours)))
        span_weights[first_week, last_week] = row_counts[is_start] / (
            last_week - first_week + 1
        )
        overlap = np.triu(span_weights.cumsum(axis=0)[:, ::-1].cumsum(axis=1)[:, ::-1])
        gram_matrix = (
            np.diag(np.bincount(week_idx, row_counts)) - overlap - np.triu(overlap, 1).T
        )

        sums = np.zeros((len(hours), len(measures)))
        np.add.at(sums, week_idx, np.stack(moments["sums"].to_numpy()))
        products = np.stack(moments["products"].to_numpy()).sum(axis=0)
        explained = (
            sums[:, 0] @ np.linalg.pinv(gram_matrix, rcond=1e-12, hermitian=True) @ sums
        )
        net_products = dict(zip(measures, products - explained))
        return pa.Table.from_pylist(
            [{"rows": row_counts.sum(), "within": products[0], **net_products}]
        )

    return remove_week_effects
