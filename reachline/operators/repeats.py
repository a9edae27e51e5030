"""Separate rows with unique keys from duplicate candidates without shuffling full rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    expr,
    shiftright,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from reachline.operators.relational import union_by_name
from reachline.session import BROADCAST_BYTES, BULK_ROWS, checkpoint

_ROWS_PER_WORD = 64
_BROADCAST_BYTES_PER_WORD = 48


class DuplicateKeyFilter:
    """A size-bounded Bloom filter of keys that occur more than once across the input DataFrames.

    Building it shuffles only key hashes. There are no false negatives. Hash collisions or a
    saturated filter can cause false positives, which add work but do not affect results.
    """

    def __init__(self, dfs: Sequence[DataFrame], keys: Sequence[str]):
        self._hash = shiftrightunsigned(xxhash64(*keys), 16).alias("_hash")
        hashes_df = union_by_name(df.select(self._hash) for df in dfs)
        max_words = (
            BROADCAST_BYTES.get(hashes_df.sparkSession) // _BROADCAST_BYTES_PER_WORD
        )
        num_words = max(min(hashes_df.count() // _ROWS_PER_WORD, max_words), 1)
        # The upper half of the hash selects a 64-bit word; the lower half selects four bits in it.
        self._word = (shiftright("_hash", 24) % num_words).alias("_word")
        bits = [
            expr(f"shiftleft(1L, int(shiftright(_hash, {n}) & 63))")
            for n in (0, 6, 12, 18)
        ]
        self._mask = reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
        duplicate_hashes_df = hashes_df.groupBy("_hash").count().where("count > 1")
        grouped_by_word = duplicate_hashes_df.groupBy(self._word)
        self._bits = checkpoint(grouped_by_word.agg(bit_or(self._mask).alias("_set")))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split one of the inputs into rows with known-unique keys and duplicate candidates."""
        hashed_df = df.select("*", self._hash).select("*", self._word)
        joined_df = hashed_df.join(broadcast(self._bits), "_word", "left")
        unique_df = joined_df.where(~self._may_repeat())
        candidates_df = joined_df.where(self._may_repeat())
        return unique_df.select(*df.columns), candidates_df.select(*df.columns)

    def _may_repeat(self) -> Column:
        return zeroifnull("_set").bitwiseAND(self._mask) == self._mask


def should_use_bloom_filter(df: DataFrame) -> bool:
    """Return whether ``df`` is large enough to justify the extra passes of `DuplicateKeyFilter`."""
    return df.count() >= BULK_ROWS.get(df.sparkSession)


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Apply `DuplicateKeyFilter.split` to ``df``. For small inputs, all rows are candidates."""
    return (
        DuplicateKeyFilter([df], keys).split(df)
        if should_use_bloom_filter(df)
        else (df.where("false"), df)
    )
