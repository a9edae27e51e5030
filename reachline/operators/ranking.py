"""Distributed row numbering and exact percentiles that avoid single-task bottlenecks."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from reachline.functions.vectors import array_literal
from reachline.operators.history import History, running_total
from reachline.operators.relational import lookup_join
from reachline.session import checkpoint, materialize

# monotonically_increasing_id() stores a row's index within its partition in the lower 33 bits.
_INDEX_MASK = (1 << 33) - 1


def number_rows(df: DataFrame, order: Sequence[Column], output_col: str) -> DataFrame:
    """Sort globally and add row numbers starting at 1. Output partitions are in sort order.

    Only per-partition row counts are collected to the driver.
    """
    sorted_df = checkpoint(
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order, "_origin")
        .withColumn("_range", spark_partition_id())
        .withColumn("_index", monotonically_increasing_id().bitwiseAND(_INDEX_MASK))
    )
    partition_sizes = dict(sorted_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    row_number = get(array_literal(list(offsets), "array<long>"), "_range") + col(
        "_index"
    )
    return sorted_df.select(row_number.alias(output_col), *df.columns)


def describe_exactly(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: dict[str, float]
) -> DataFrame:
    """Compute ``size``, ``mean`` and the named percentiles of an integer column per non-null key.

    Percentile p is interpolated at position p * (size - 1) of the sorted values. Spark's built-in
    ``percentile`` holds a group's distinct values in memory; this ranks them with `History`.
    """
    values_df = materialize(df.select(*keys, value_col).dropna())
    row_count = count("*")
    mean = F.sum(col(value_col).cast("decimal(19,0)")).cast("double") / row_count
    stats_df = values_df.groupBy(*keys).agg(row_count.alias("size"), mean.alias("mean"))
    ranked_df = (
        History.of(values_df, keys, [value_col]).scan(_rank=running_total("1")).rows
    )

    def interpolate_percentile(quantile: float) -> Column:
        distance = F.abs(col("_rank") - 1 - (col("size") - 1) * quantile)
        return F.sum(when(distance < 1, (1 - distance) * col(value_col)))

    return (
        lookup_join(ranked_df, stats_df, keys, "inner", sized_by=values_df)
        .groupBy(*keys, "size", "mean")
        .agg(
            *[
                interpolate_percentile(quantile).alias(name)
                for name, quantile in percentiles.items()
            ]
        )
    )
