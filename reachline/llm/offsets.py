"""Per-key row offsets, computed with a distributed prefix sum that tolerates skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, xxhash64

from reachline.session import get_shuffle_partitions


def with_offsets(
    df: DataFrame,
    key: str,
    id_cols: Sequence[str],
    length: Column,
    output_col: str,
    seed: int = 0,
) -> DataFrame:
    """Add the cumulative ``length`` of the preceding rows with the same non-null ``key``.

    Rows are ordered by a hash that depends only on ``id_cols`` and the seed. Its high bits split
    each key into evenly sized buckets that are summed in parallel, so no task processes a whole
    key. ``df`` is scanned twice.
    """
    bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 1
    df = df.withColumns({"_order": xxhash64(lit(seed), *id_cols), "_length": length})
    df = df.withColumn("_stretch", shiftright("_order", 64 - bucket_bits))

    def sum_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("_length").over(cumulative_window) - col("_length")

    bucket_offsets = (
        df.groupBy(key, "_stretch")
        .agg(F.sum("_length").alias("_length"))
        .select(key, "_stretch", sum_preceding([key], ["_stretch"]).alias("_start"))
    )
    local_offset = sum_preceding([key, "_stretch"], ["_order", *id_cols])
    return (
        df.join(bucket_offsets.hint("merge"), [key, "_stretch"])
        .withColumn(output_col, col("_start") + local_offset)
        .drop("_order", "_length", "_stretch", "_start")
    )
