import heapq
import random
import zlib
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, length

from reachline.llm import jobs
from reachline.llm.columns import digest, to_utf8
from reachline.llm.sharding import assign_shards, allocate_group_counts, write_shards
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, generate_text


def compute_greedy_shard_loads(sizes, num_shards):
    heap = [(0, shard) for shard in range(num_shards)]
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))
    return +Counter({shard: load for load, shard in heap})


def shard_by_text(docs, num_shards):
    return assign_shards(
        docs,
        num_shards,
        digest(to_utf8("text")),
        length(to_utf8("text")) + 1,
        col("doc_id"),
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(0, 500), st.integers(1, 200)), st.integers(1, 9))
def test_histogram_allocation_matches_per_group_greedy_loads(size_counts, num_shards):
    histogram = sorted(size_counts.items(), reverse=True)
    loads = Counter()
    for (size, count), allocation in zip(
        histogram, allocate_group_counts(histogram, num_shards)
    ):
        assert allocation.total() == count
        loads.update(
            {shard: size * num_groups for shard, num_groups in allocation.items()}
        )
    assert +loads == compute_greedy_shard_loads(
        Counter(size_counts).elements(), num_shards
    )


def test_groups_are_colocated_and_loads_match_greedy_assignment(spark):
    rng = random.Random(10)
    texts = [generate_text(rng, rng.randint(1, 400)) for _ in range(200)] + [
        f"{i:09}" for i in range(150)
    ]
    rows = list(enumerate(texts + ["a crowd of copies"] * 170)) + make_edge_case_rows(
        5_000
    )
    docs = documents(spark, rows, clashing=True)
    sharded = shard_by_text(docs, 5).collect()
    group_sizes = Counter()
    loads = Counter()
    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for row in sharded:
        text = (row.text or "").encode()
        group_sizes[text] += len(text) + 1
        loads[row.shard] += len(text) + 1
        shards_by_text[text].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
    assert sort_rows((row.doc_id, row.text) for row in sharded) == sort_rows(rows)
    assert loads == compute_greedy_shard_loads(group_sizes.values(), 5)
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert sort_rows(shard_by_text(docs.repartition(3), 5).collect()) == sort_rows(
        sharded
    )


def test_empty_table_produces_empty_shards(spark):
    assert shard_by_text(documents(spark, []), 4).collect() == []


def test_shard_assignment_report_round_trips_through_parquet(spark, tmp_path):
    documents(spark, [(1, "éa"), (2, None), (3, "b")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    write_shards(jobs.shard_assignment(spark, str(tmp_path)), f"{tmp_path}/shards")
    assert sort_rows(spark.read.parquet(f"{tmp_path}/shards").collect()) == [
        (1, 4, zlib.crc32("éa".encode()), "bytes", 0, None, 0),
        (2, 1, 0, "bytes", 0, None, 2),
        (3, 2, zlib.crc32(b"b"), "bytes", 0, None, 1),
    ]
