"""Baseline demand model: an area level times an hour-of-week factor, matching both marginals.

This is the Poisson maximum-likelihood fit. Given the 168 factors, each area's level follows from
its own rows, so only the factors are fitted iteratively. Newton's method is used because iterative
proportional fitting converges very slowly when reductions exclude so many hours that the optimum
is only reached in the limit.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from reachline.functions.clock import HOURS_PER_WEEK, hour_of_week
from reachline.functions.vectors import array_literal
from reachline.schemas import AREA_ID
from reachline.session import checkpoint

_TOLERANCE = 1e-11
_MAX_ITERATIONS = 1000


def fit_unreduced_baseline(area_hours: DataFrame) -> DataFrame:
    """Return unreduced hours, their purchases and the fitted rate per area and hour of week."""
    cell = struct("hour_of_week", "hour_count", "purchase_count")
    areas = checkpoint(
        area_hours.where("reduced_micros = 0")
        .groupBy(AREA_ID, hour_of_week("hour").alias("hour_of_week"))
        .agg(
            count("*").alias("hour_count"),
            F.sum("purchase_count").alias("purchase_count"),
        )
        .groupBy(AREA_ID)
        .agg(
            collect_list(cell).alias("cells"),
            F.sum("purchase_count").alias("purchases"),
        )
    )
    factors = array_literal(_fit_weekly_factors(areas).tolist())
    exposure = aggregate(
        "cells", lit(0.0), lambda acc, c: acc + c.hour_count * factors[c.hour_of_week]
    )
    return (
        areas.withColumn("level", zeroifnull(try_divide("purchases", exposure)))
        .select(AREA_ID, inline("cells"), "level")
        .withColumn("expected_per_hour", col("level") * factors[col("hour_of_week")])
        .drop("level")
    )


def _fit_weekly_factors(areas: DataFrame) -> np.ndarray:
    observed = np.zeros(HOURS_PER_WEEK)
    factors = np.zeros(HOURS_PER_WEEK)
    cells_by_slot = areas.select(inline("cells")).groupBy("hour_of_week")
    for slot, purchases, hours in cells_by_slot.sum(
        "purchase_count", "hour_count"
    ).collect():
        observed[slot], factors[slot] = purchases, purchases / hours
    active = observed > 0
    scale = np.sqrt(observed[active])

    for _ in range(_MAX_ITERATIONS):
        coupling = _compute_coupling_matrix(areas, factors)[np.ix_(active, active)]
        fitted = coupling.sum(axis=0)
        if np.allclose(fitted, observed[active], rtol=_TOLERANCE, atol=0):
            return factors
        hessian = (np.diag(fitted) - coupling) / np.outer(scale, scale)
        gradient = (observed[active] - fitted) / scale
        step = (
            np.linalg.solve(hessian + _TOLERANCE / 100 * np.eye(len(scale)), gradient)
            / scale
        )
        # This damping guarantees that every step improves the fit (Sun and Tran-Dinh, 2019).
        step_range = max(np.ptp(step), _TOLERANCE)
        factors[active] *= np.exp(step * np.log1p(step_range) / step_range)
    raise ArithmeticError(
        f"the weekly factors did not converge in {_MAX_ITERATIONS} passes"
    )


def _compute_coupling_matrix(areas: DataFrame, factors: np.ndarray) -> np.ndarray:
    """Sum, over all areas, the fitted purchases in hour i times the fitted share of hour j."""
    num_slots = len(factors)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((num_slots, num_slots))
        for batch in batches:
            area_idx = batch["cells"].value_parent_indices()
            cells = batch["cells"].flatten()
            shares = np.zeros((batch.num_rows, num_slots))
            shares[area_idx, cells.field("hour_of_week")] = cells.field("hour_count")
            shares *= factors
            shares /= shares.sum(axis=1, keepdims=True)
            total += (shares.T * batch["purchases"].to_numpy()) @ shares
        yield pa.record_batch({"entry": np.arange(total.size), "value": total.ravel()})

    areas_with_purchases = areas.where("purchases > 0").select("cells", "purchases")
    partial_sums = areas_with_purchases.mapInArrow(
        sum_partition, "entry long, value double"
    )
    flat_indices, values = partial_sums.groupBy("entry").sum("value").toArrow().columns
    return np.bincount(flat_indices, values, num_slots * num_slots).reshape(
        num_slots, num_slots
    )
