"""Point-in-time joins that avoid the row explosion of a range join.

The operators union both sides into one timeline per key and apply a running window aggregate, so
the cost is that of sorting both sides, regardless of how many rows fall within a time range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, struct, when

from reachline.operators.history import History, forward_fill, running_total
from reachline.operators.relational import union_by_name


def as_of_join(
    df: DataFrame,
    states_df: DataFrame,
    key: str,
    time: str,
    sized_by: Sequence[DataFrame] = (),
) -> DataFrame:
    """Join each row to the latest state for its key at or before its timestamp.

    ``states_df`` must have one row per key and timestamp. Unmatched rows get null state columns.
    """
    value_cols = [name for name in states_df.columns if name not in (key, time)]
    state_structs_df = states_df.dropna(subset=[key, time]).select(
        key, time, struct(*value_cols).alias("_state"), lit(False).alias("_is_row")
    )
    timeline_df = union_by_name([df.withColumn("_is_row", lit(True)), state_structs_df])
    history = History.of(timeline_df, [key], [time, "_is_row"], sized_by)
    matched_df = history.scan(_in_force=forward_fill("_state")).rows.where("_is_row")
    return matched_df.select(*df.columns, "_in_force.*")


def add_prior_totals(
    df: DataFrame,
    facts_df: DataFrame,
    key: str,
    time: str,
    sized_by: Sequence[DataFrame] = (),
) -> DataFrame:
    """Add per-key sums of the measures in ``facts_df`` strictly before each row's timestamp."""
    measures = [name for name in facts_df.columns if name not in (key, time)]
    timeline_df = union_by_name(
        [
            df.withColumn("_is_fact", lit(False)),
            facts_df.dropna(subset=[key, time]).withColumn("_is_fact", lit(True)),
        ]
    )
    history = History.of(timeline_df, [key], [time, "_is_fact"], sized_by)
    totals_df = history.scan(**{name: running_total(name) for name in measures}).rows
    return totals_df.where("NOT _is_fact").select(*df.columns, *measures)


def add_prior_totals_at_instants(
    df: DataFrame,
    instants: dict[str, Column],
    facts_df: DataFrame,
    key: str,
    time: str,
    sized_by: Sequence[DataFrame] = (),
) -> DataFrame:
    """Apply `add_prior_totals` at several instants per row, adding a struct column for each.

    Subtracting two structs gives the totals for the interval between them. Rows in ``df`` must be
    distinct.
    """
    measures = [name for name in facts_df.columns if name not in (key, time)]
    exploded_df = df.select(
        "*", posexplode(array(*instants.values())).alias("_instant", time)
    )
    totals_df = add_prior_totals(exploded_df, facts_df, key, time, sized_by)

    def build_totals_struct(index: int) -> Column:
        is_instant = col("_instant") == index
        return struct(*[F.max(when(is_instant, col(m))).alias(m) for m in measures])

    return totals_df.groupBy(*df.columns).agg(
        *[build_totals_struct(index).alias(name) for index, name in enumerate(instants)]
    )
