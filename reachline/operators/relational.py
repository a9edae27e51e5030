"""Helpers for unions, deduplication by key and lookup joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    expr,
    lit,
    pmod,
    sequence,
)

from reachline.session import BROADCAST_BYTES, checkpoint, get_shuffle_partitions

_MOST_LISTED_IDS = 5_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], precedence_cols: Sequence[str]
) -> DataFrame:
    """Return the top row per key, ordered by ``precedence_cols`` descending with nulls last.

    Spark also applies the rank limit before the shuffle, so each task emits one row per key.
    """
    order_sql = ", ".join(f"`{name}` DESC" for name in precedence_cols)
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_sql}) AS _rank"
    return df.selectExpr("*", rank_sql).where("_rank = 1").drop("_rank")


class Lookup:
    """A lookup table with few rows per key, prepared for joins to potentially skewed data.

    The table is broadcast if its estimated size is within the broadcast threshold. Otherwise both
    sides are shuffled, and each key is salted in proportion to its row count.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str]):
        self.table = checkpoint(lookup_df)
        self.keys = list(keys)
        size_bytes = (
            self.table.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0]
            or 0
        )
        self.is_small = size_bytes <= BROADCAST_BYTES.get(lookup_df.sparkSession)

    def join(
        self, df: DataFrame, how: str, sized_by: DataFrame | None = None
    ) -> DataFrame:
        """Join ``df`` to the lookup table using an inner, left, semi or anti join.

        ``sized_by`` is an optional DataFrame with a similar key distribution to ``df`` that is
        cheaper to count.
        """
        if self.is_small:
            return df.join(broadcast(self.table), self.keys, how)
        return salted_join(df, self.table, self.keys, how, sized_by)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Run a sort-merge join with salted hot keys, the shuffle strategy of `Lookup.join`.

    Use this directly for a materialized lookup table that is known to grow with the data.
    """
    hot_keys_df = _find_hot_keys(df if sized_by is None else sized_by, keys)
    num_salts = coalesce("_salts", lit(1))
    row_salt = pmod(F.hash(*df.columns), num_salts).alias("_salt")
    all_salts = explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    salted_df = left_join_small_table(df, hot_keys_df, keys).select(
        *df.columns, row_salt
    )
    replicated_df = left_join_small_table(lookup_df, hot_keys_df, keys).select(
        *lookup_df.columns, all_salts
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return keys larger than a quarter of the average partition, with their salt counts.

    The threshold limits the result to four keys per shuffle partition.
    """
    key_counts_df = checkpoint(df.groupBy(*keys).count())
    total_rows = key_counts_df.agg(F.sum("count")).first()[0] or 0
    threshold = total_rows // (4 * get_shuffle_partitions(df.sparkSession)) + 1
    return key_counts_df.where(f"count > {threshold}").selectExpr(
        *keys, f"ceil(count / {threshold}) AS _salts"
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Run `Lookup.join` against a lookup table that is only used once."""
    return Lookup(lookup_df, keys).join(df, how, sized_by)


def left_join_small_table(
    df: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a null-safe broadcast left join against a table that is known to be small."""
    key_aliases = {key: f"_their_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    joined_df = df.join(
        broadcast(small_df.withColumnsRenamed(key_aliases)), join_condition, "left"
    )
    return joined_df.drop(*key_aliases.values())


def build_pushdown_filter(ids_df: DataFrame) -> Column | None:
    """Build an IN predicate for Parquet pushdown from a DataFrame with one string column.

    Return None if there are too many values to inline.
    """
    ids = [value for (value,) in ids_df.dropna().take(_MOST_LISTED_IDS + 1)]
    if len(ids) > _MOST_LISTED_IDS:
        return None
    literals = ", ".join(f"string(X'{value.encode().hex()}')" for value in ids)
    return expr(f"`{ids_df.columns[0]}` IN ({literals})" if ids else "false")


def find_differing_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two DataFrames."""
    signed_df = union_by_name(
        [old_df.withColumn("_sign", lit(-1)), new_df.withColumn("_sign", lit(1))]
    )
    columns = [name for name in signed_df.columns if name != "_sign"]
    net_counts_df = signed_df.groupBy(*columns).agg(F.sum("_sign").alias("_balance"))
    return net_counts_df.where("_balance != 0").drop("_balance")
