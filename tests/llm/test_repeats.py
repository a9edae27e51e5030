import random
import re
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reachline.llm.repeats import remove_repeats
from reachline.llm.suffix_array import build_lyndon_groups, build_suffix_array
from tests.llm.corpus import (
    replace_words,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from(b"\0ab\xff"), max_size=60).map(bytes)


@settings(deadline=None, database=None)
@given(SMALL_ALPHABET_BYTES | st.binary())
def test_suffix_array_is_in_lexicographic_order(data):
    assert build_suffix_array(data).tolist() == sorted(
        range(len(data)), key=lambda i: data[i:]
    )


@settings(deadline=None, database=None)
@given(SMALL_ALPHABET_BYTES)
def test_suffixes_are_grouped_by_lyndon_prefix(data):
    groups = build_lyndon_groups(data)
    prefixes = []
    for i in range(len(data)):
        smaller_suffixes = [j for j in range(len(data) + 1) if data[j:] < data[i:]]
        assert groups.previous_smaller[i] == max(
            (j for j in smaller_suffixes if j < i), default=-1
        )
        prefixes.append(data[i : min(j for j in smaller_suffixes if j > i)])
    for i, prefix in enumerate(prefixes):
        assert groups.first_rank[groups.group[i]] == 1 + sum(
            other < prefix for other in prefixes
        )


def brute_force(rows, length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(doc for doc in encoded_docs if doc[0] is not None):
        for i in range(len(data) - length + 1):
            min_id_by_window.setdefault(data[i : i + length], doc_id)
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if doc_id is not None and min_id_by_window[data[i : i + length]] < doc_id:
                removal_mask[i : i + length] = b"\1" * length
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), [
            (run[0], run[-1] + 1) for run in removed_runs
        ], kept_bytes


def assert_matches_brute_force(docs, length=50, **sizes):
    rows = remove_repeats(docs, length, **sizes).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept)) for r in rows
    ]
    assert sort_rows(actual) == sort_rows(
        brute_force(docs.select("doc_id", "text").collect(), length)
    )


def planted():
    rng = random.Random(3)
    base = generate_text(rng, 300)
    passage = generate_text(rng, 30)
    line = generate_text(rng, 30)[:33]
    texts = [
        base,
        base,
        *(replace_words(rng, base, rng.sample(range(300), 4)) for _ in range(20)),
    ]
    texts += [
        f"{generate_text(rng, 9)} {passage} {generate_text(rng, 9)}" for _ in range(60)
    ]
    texts += [
        "".join(rng.choices("ab", k=12)).join(["-" * 9, line, "-" * 9])
        for _ in range(60)
    ]
    texts += [
        f"{rng.random()}#{passage.encode()[:n].hex()[:n]}${rng.random()}"
        for n in (47, 47, 48, 48)
    ]
    texts += [
        "ab" * 900,
        "ba" * 30,
        "z" * 50,
        "z" * 49,
        "z" * 49,
        generate_text(rng, 40) * 2,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("sizes", [{}, {"parcel_bytes": 5_000, "group_bytes": 1_600}])
def test_matches_brute_force_regardless_of_partitioning(spark, sizes):
    assert_matches_brute_force(
        documents(
            spark,
            planted() + make_edge_case_rows() + make_edge_case_rows()[-4:],
            clashing=True,
        ),
        **sizes,
    )


def test_matches_brute_force_on_short_binary_strings(spark):
    rng = random.Random(4)
    rows = [
        (i // 2, "".join(rng.choices("a\0", k=rng.randint(0, 60)))) for i in range(120)
    ]
    assert_matches_brute_force(
        documents(spark, rows), length=12, parcel_bytes=500, group_bytes=400
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_table_and_texts_shorter_than_window(spark, rows):
    assert_matches_brute_force(documents(spark, rows))


def test_matches_brute_force_on_sample_corpus(spark, small_dir):
    assert_matches_brute_force(spark.read.parquet(f"{small_dir}/documents.parquet"))


def test_texts_are_shuffled_only_once(spark, small_dir):
    result = remove_repeats(spark.read.parquet(f"{small_dir}/documents.parquet"))
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"ReusedExchange .* hashpartitioning\(parcel", plan)) == 2
