"""Balanced sharding using longest-processing-time (LPT) scheduling (Graham, 1969).

Groups of rows that must stay together are processed in descending size order, and each is assigned
to the least-loaded shard. Groups of equal size are interchangeable, so the heap only needs the size
histogram to compute a per-shard quota for each size. Spark then assigns groups by those quotas. The
resulting shard loads are the same as when scheduling each group individually.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    get,
    lit,
    row_number,
    xxhash64,
)

from reachline.llm.columns import row_struct
from reachline.llm.offsets import with_offsets
from reachline.operators.relational import lookup_join, salted_join
from reachline.session import materialize

# Sizes are bucketed into classes by this many leading bits and scheduled using the class mean.
# This is exact below 16,384 and keeps the histogram under 420,000 rows for any input.
_SIZE_BITS = 14


def assign_shards(
    df: DataFrame, num_shards: int, group_key: Column, size: Column, row_id: Column
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within the shard, both zero-based and contiguous.

    ``group_key`` must not be null; a null ``size`` counts as 0. Slots are ordered by a hash of the
    group key and ``row_id``, giving each shard a deterministic pseudorandom order. Duplicate rows
    each get a slot. Load ties go to the lower-numbered shard, shards may be empty, and existing
    ``shard`` or ``slot`` columns are overwritten. ``df`` is read twice and shuffled once.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = df.select(
        row_struct(),
        group_key.alias("group"),
        xxhash64(row_id).alias("member"),
        coalesce(size.cast("long"), lit(0)).alias("size"),
    )
    member_keys = ["group", "member"]
    members_df = materialize(
        keyed_df.groupBy(*member_keys).agg(
            F.sum("size").alias("size"), F.count("*").alias("repeats")
        )
    )
    groups_df = materialize(
        members_df.groupBy("group").agg(F.sum("size").alias("size"))
    )
    group_shards_df = materialize(_assign_groups_to_shards(groups_df, num_shards))
    member_shards_df = materialize(
        salted_join(members_df, group_shards_df, ["group"], "inner")
    )
    slots_df = with_offsets(
        member_shards_df, "shard", member_keys, col("repeats"), "first_slot"
    )
    duplicate_index = (
        row_number().over(Window.partitionBy(*member_keys).orderBy("member")) - 1
    )
    row_with_shard = col("row").withField("shard", col("shard"))
    return (
        keyed_df.join(slots_df.select(*member_keys, "shard", "first_slot"), member_keys)
        .select(
            row_with_shard.withField("slot", col("first_slot") + duplicate_index).alias(
                "row"
            )
        )
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Large shards span several files, named in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def allocate_group_counts(
    histogram: Iterable[tuple[int, int]], num_shards: int
) -> Iterator[Counter]:
    """Yield per-shard group counts for each (size, number of groups) pair, given largest first."""
    heap = [(0, shard) for shard in range(num_shards)]
    for size, remaining in histogram:
        allocation, max_entry = Counter(), None
        while remaining:
            if remaining >= 2 * num_shards:
                max_entry = max_entry or max(heap)
                if (heap[0][0] + size, heap[0][1]) > max_entry:
                    # The loads are balanced, so the remaining assignments are round-robin.
                    rounds, remaining = divmod(remaining, num_shards)
                    heap = [(load + rounds * size, shard) for load, shard in heap]
                    allocation.update(dict.fromkeys(range(num_shards), rounds))
                    continue
            load, shard = heapq.heappop(heap)
            # Assign groups to the least-loaded shard until it reaches the next-lowest load.
            count = (
                min(max((heap[0][0] - load) // size, 1), remaining)
                if heap and size
                else remaining
            )
            heapq.heappush(heap, entry := (load + count * size, shard))
            max_entry = max_entry and max(max_entry, entry)
            allocation[shard] += count
            remaining -= count
        yield allocation


def _assign_groups_to_shards(groups_df: DataFrame, num_shards: int) -> DataFrame:
    dropped_bits = f"greatest(length(bin(size)) - {_SIZE_BITS}, 0)"
    size_class = expr(f"shiftleft(shiftright(size, {dropped_bits}), {dropped_bits})")
    groups_df = groups_df.withColumn("class", size_class)
    mean_size = F.round(avg("size")).cast("long").alias("size")
    histogram = (
        groups_df.groupBy("class")
        .agg(mean_size, F.count("*").alias("groups"))
        .toArrow()
    )
    histogram = histogram.sort_by([("class", "descending")])
    shard_ids, cumulative_counts = [], []
    for allocation in allocate_group_counts(
        zip(histogram["size"].to_pylist(), histogram["groups"].to_pylist()), num_shards
    ):
        shard_ids.append(list(allocation))
        cumulative_counts.append(list(accumulate(allocation.values())))
    quotas_df = groups_df.sparkSession.createDataFrame(
        pa.table(
            {
                "class": histogram["class"],
                "takers": shard_ids,
                "ends": cumulative_counts,
            }
        ),
        "class long, takers array<int>, ends array<long>",
    )
    ranked_df = with_offsets(groups_df, "class", ["group"], lit(1), "rank")
    quota_index = F.size(F.filter("ends", lambda end: end <= col("rank")))
    return lookup_join(
        ranked_df, quotas_df, ["class"], "inner", sized_by=groups_df
    ).select("group", get("takers", quota_index).alias("shard"))
