import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from reachline.llm.mixing import Mix, sample_blocks, permute_index
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    uses_python_udf,
    split_words,
)


def compute_capped_targets(sizes, weights, total, max_epochs):
    """Compute per-source targets, redistributing the excess until none exceeds its epoch cap."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            s: (total - sum(capped.values())) * w / sum(uncapped.values())
            for s, w in uncapped.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if shares[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def make_traceable_docs():
    """Return document rows in which each word encodes its document ID and position."""
    rng = random.Random(11)
    sources = ["b"] * 6 + ["B", "a", "é", "", None]
    return [
        (
            i,
            " ".join(f"{i}:{n}" for n in range(rng.randint(0, 90))),
            rng.choice(sources),
        )
        for i in range(200)
    ]


def draw(docs, **options):
    return Mix.draw(
        docs, (5, 2, 1), 1.5, 2, block_tokens=16, shard_blocks=50, **options
    )


@pytest.fixture(scope="module")
def mix(spark):
    return draw(documents(spark, make_traceable_docs(), clashing=True))


def test_permute_index_is_a_permutation_for_every_size_and_key(spark):
    cases = spark.range(1, 40).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS index"
    )
    permuted = cases.withColumns(
        {k: permute_index(col("index"), col("size"), lit(k)) for k in "ab"}
    ).collect()
    for key in "ab":
        assert sorted((r.size, r[key]) for r in permuted) == sorted(
            (r.size, r["index"]) for r in permuted
        )
    assert (
        sum(r.a == r.b for r in permuted) < 80
        and sum(r.a == r["index"] for r in permuted) < 80
    )


def test_source_token_counts_match_capped_targets(mix):
    source_by_id = {i: source for i, _, source in make_traceable_docs()}
    sizes = Counter()
    sampled_tokens = Counter()
    for _, text, source in make_traceable_docs():
        sizes[source] += len(split_words(text))
    weights = dict(zip(["", "B", "a", "b", "é", None], [5, 2, 1] * 2))
    targets = compute_capped_targets(sizes, weights, 1.5 * sizes.total(), 2)
    ledger = mix.ledger()
    for row in ledger.collect():
        source = source_by_id.pop(row.doc_id)
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken <= 2 * row.size
        sampled_tokens[source] += row.taken
    assert sampled_tokens == pytest.approx(targets, abs=0.5)
    assert not source_by_id and not uses_python_udf(ledger)


def test_block_tokens_match_ledger_counts(mix):
    blocks = mix.blocks().collect()
    slots = defaultdict(list)
    for block in blocks:
        slots[block.shard].append(block.slot)
        positions = [tuple(map(int, word.split(":"))) for word in block.tokens]
        assert all(
            b == (a[0], a[1] + 1) or b[1] == 0 for a, b in zip(positions, positions[1:])
        )
    assert all(
        sorted(slots[shard]) == list(range(50)) for shard in range(len(slots) - 1)
    )
    assert sum(len(block.tokens) != 16 for block in blocks) <= 2 * 6
    word_counts = Counter(word for block in blocks for word in block.tokens)
    tokens_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert max(word_counts.values()) == 2
    assert tokens_per_doc == Counter(
        {row.doc_id: row.taken for row in mix.ledger().collect()}
    )


def test_document_copy_counts_match_ledger(mix):
    mixed_df = mix.documents()
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert mixed_df.columns == mix.docs.columns
    for row in mix.ledger().collect():
        assert abs(copy_counts[row.doc_id] * row.size - row.taken) < max(row.size, 1)


def test_sampling_is_independent_of_row_order_and_partitioning(spark, configure, mix):
    expected = sort_rows(mix.ledger().collect())
    configure("spark.sql.shuffle.partitions", 3)
    assert (
        sort_rows(
            draw(documents(spark, make_traceable_docs()[::-1])).ledger().collect()
        )
        == expected
    )


def test_source_counts_per_shard_have_multinomial_variance(spark):
    rows = [("a", 3_000, 6_000.0), ("b", 90_000, 14_000.0)]
    targets = spark.createDataFrame(
        rows, "source string, source_size long, target double"
    )
    sampled_df = sample_blocks(targets, block_tokens=1, shard_blocks=100).where(
        "source = 'a'"
    )
    counts = [row["count"] for row in sampled_df.groupBy("shard").count().collect()]
    assert np.mean(counts) == 30 and np.var(counts) == pytest.approx(
        100 * 0.3 * 0.7, rel=0.3
    )


def test_handles_edge_case_rows_named_weights_and_empty_table(spark):
    rows = make_edge_case_rows(3_000) + [
        (1, "left out", "unnamed"),
        (2, "", "wordless"),
    ]
    ledger = Mix.draw(
        documents(spark, rows), {None: 1, "wordless": 1}, 9, max_epochs=2
    ).ledger()
    expected = [
        (i, 0 if source else 2 * len(split_words(text))) for i, text, *source in rows
    ]
    assert sort_rows(ledger.select("doc_id", "taken").collect()) == sort_rows(expected)
    assert draw(documents(spark, [])).ledger().collect() == []
