"""Explode time spans into one row per hour, day or month so that range joins become equi-joins."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, greatest, least, sequence, when

from reachline.functions.clock import (
    MICROSECOND,
    ColumnOrSql,
    add_month,
    as_column,
    elapsed_micros,
    month_start,
    tick_start,
    to_tick,
)


def spread(df: DataFrame, first: Column, last: Column, output_col: str) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last``, inclusive.

    Rows with reversed or null bounds are dropped.
    """
    return df.withColumn(
        output_col, explode(when(first <= last, sequence(first, last)))
    )


def overlapping_tick_range(
    start: ColumnOrSql, end: ColumnOrSql, unit: timedelta
) -> tuple[Column, Column]:
    """Return the first and last ticks that overlap the half-open interval ``[start, end)``."""
    return to_tick(start, unit), to_tick(as_column(end) - MICROSECOND, unit)


def overlap_micros(
    start_col: str, end_col: str, tick_col: str, unit: timedelta
) -> Column:
    """Return the overlap in microseconds between a span and a tick that it intersects."""
    period_start = tick_start(tick_col, unit)
    return elapsed_micros(
        greatest(start_col, period_start), least(end_col, period_start + unit)
    )


def split_by_month(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Split each span into one row per month, with ``month_start`` and overlap in ``micros``."""
    last_month = month_start(col(end_col) - MICROSECOND)
    months = sequence(month_start(start_col), last_month, expr("INTERVAL 1 MONTH"))
    period_start = col("month_start").cast("timestamp_ntz")
    overlap = elapsed_micros(
        greatest(start_col, period_start), least(end_col, add_month(period_start))
    )
    monthly_df = df.withColumn(
        "month_start", explode(when(col(start_col) < col(end_col), months))
    )
    return monthly_df.withColumn("micros", overlap)
