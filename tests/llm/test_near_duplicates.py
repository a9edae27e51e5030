import random
from itertools import combinations

import numpy as np
import pytest

from reachline.llm.minmax import MinMaxHasher
from reachline.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from reachline.session import BROADCAST_BYTES
from tests.llm.corpus import (
    ascii_lower,
    replace_words,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)

HASHER = MinMaxHasher(percent=85)


def shingles(text):
    words = split_words(ascii_lower(text))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 85 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), doc_label, doc_shingles in zip(rows, labels, shingle_sets):
        ids = [
            i
            for (i, _), label in zip(rows, labels)
            if label == doc_label and i is not None
        ]
        yield doc_id, len(doc_shingles), min(ids, default=None), doc_id == min(
            ids, default=None
        )


def planted():
    """Return rows with chained edits, a near-threshold cluster, boilerplate and exact copies."""
    rng = random.Random(5)
    texts = [generate_text(rng, 100)]
    for step in range(12):
        texts.append(replace_words(rng, texts[-1], [7 * step + 5]))
    cluster_base = generate_text(rng, 125)
    boilerplate = generate_text(rng, 70)
    texts += [
        replace_words(rng, cluster_base, rng.sample(range(125), rng.randint(1, 3)))
        for _ in range(70)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(4, 20))}" for _ in range(30)
    ]
    boundary_text = generate_text(rng, 24)
    texts += [
        boundary_text,
        boundary_text.rsplit(" ", 3)[0],
        boundary_text.split(" ", 4)[4],
        boundary_text.replace(" ", "\n\t"),
    ]
    texts += texts[:3]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "block_shingles, broadcast_bytes", [(200_000, 1 << 20), (8_000, -1)]
)
def test_matches_brute_force_regardless_of_block_size(
    spark, configure, block_shingles, broadcast_bytes
):
    configure(BROADCAST_BYTES, broadcast_bytes)
    rows = planted() + make_edge_case_rows()
    groups_df = find_near_duplicate_groups(
        documents(spark, rows, clashing=True), HASHER, block_shingles
    )
    assert sort_rows(groups_df.collect()) == sort_rows(brute_force(rows))


def test_matches_brute_force_on_sample_corpus(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    expected = brute_force(docs.select("doc_id", "text").collect())
    assert sort_rows(find_near_duplicate_groups(docs, HASHER).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_keeps_exactly_one_row_per_group(spark, configure, broadcast_bytes):
    configure(BROADCAST_BYTES, broadcast_bytes)
    rng = random.Random(6)
    a, b, c = (generate_text(rng, 100) for _ in range(3))
    expected = [(1, a), (4, b), (None, c), (7, None), (8, ""), (8, "")]
    duplicates = [
        (1, a),
        (2, a),
        (3, replace_words(rng, a, [50])),
        (None, b),
        (None, c),
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, expected + duplicates, clashing=True), HASHER
    )
    assert sort_rows(deduped_df.collect()) == sort_rows(
        documents(spark, expected, clashing=True).collect()
    )


def test_final_plan_scans_documents_once_without_repeated_rows(spark, tmp_path):
    rows = [(1, "a b c"), (2, "a b c"), (3, "A B C"), (4, "d"), (5, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/docs")
    deduped_df = drop_near_duplicates(spark.read.parquet(f"{tmp_path}/docs"))
    assert (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("FileScan parquet")
        == 1
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 4, 5]


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, []), HASHER).collect() == []


def test_min_and_max_hashes_each_estimate_jaccard_similarity():
    rng = random.Random(7)
    match_rates = []
    similarities = []
    for _ in range(200):
        text = generate_text(rng, 80)
        pair = text, replace_words(rng, text, rng.sample(range(80), 4))
        left, right = map(HASHER.signature, HASHER.shingle_sets(map(str.encode, pair)))
        match_rates.append((left == right).reshape(2, -1).mean(axis=1))
        a, b = map(shingles, pair)
        similarities.append(len(a & b) / len(a | b))
    assert np.mean(match_rates, axis=0) == pytest.approx(
        [np.mean(similarities)] * 2, abs=0.015
    )
