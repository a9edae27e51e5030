import math
import random
import re

import pytest

from reachline.llm import decontamination
from reachline.llm.columns import document_key
from reachline.llm.decontamination import (
    SeedFamily,
    compute_contamination,
    decontaminate,
    find_overlaps,
)
from reachline.session import BROADCAST_BYTES
from tests.llm.corpus import (
    replace_words,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force(rows, items):
    """Yield reference overlaps by comparing every document window with every item window."""
    for doc_id, text in rows:
        doc_words = re.findall(r"\w+", (text or "").lower())
        for item_id, item in set(items):
            item_words = re.findall(r"\w+", (item or "").lower())
            min_matches = math.ceil(11 * min(len(item_words), 13) / 13)
            for offset in range(-len(item_words), len(doc_words)):
                match_positions = [
                    i + offset
                    for i, word in enumerate(item_words)
                    if 0 <= i + offset < len(doc_words)
                    and doc_words[i + offset] == word
                ]
                windows = [
                    [i for i in match_positions if start <= i < start + 13]
                    for start in match_positions
                ]
                if overlap := {
                    i
                    for window in windows
                    if len(window) >= min_matches
                    for i in window
                }:
                    yield doc_id, item_id, min(overlap), max(overlap), len(overlap)


def planted():
    rng = random.Random(8)
    items = [
        (i, generate_text(rng, n_words))
        for i, n_words in enumerate([13, 13, 11, 10, 25, 40])
    ]
    rows = []
    for doc_id in range(120):
        item = rng.choice(items)[1]
        leaked_text = replace_words(
            rng, item, rng.sample(range(item.count(" ") + 1), rng.randint(0, 4))
        )
        prefix_length = rng.choice([0, 3, 20, 505, 511])
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, prefix_length)} {leaked_text.upper()}, {generate_text(rng, doc_id % 3)}",
            )
        )
    return rows, items + [items[0], (None, items[4][1]), (9, None), (10, "")]


@pytest.mark.parametrize("broadcast_bytes", [1 << 24, -1])
def test_seed_search_matches_brute_force(spark, configure, broadcast_bytes):
    configure(BROADCAST_BYTES, broadcast_bytes)
    rows, items = planted()
    docs = documents(spark, rows)
    overlaps = find_overlaps(docs, spark.createDataFrame(items, ITEMS_SCHEMA))
    overlaps_with_ids = docs.select("doc_id", document_key().alias("document")).join(
        overlaps, "document"
    )
    expected = sort_rows(brute_force(rows, items))
    assert sort_rows(overlaps_with_ids.drop("document").collect()) == expected
    assert 40 < len({row[0] for row in expected}) < 100 and not uses_python_udf(
        overlaps
    )


def test_matches_short_items_over_their_full_length(spark):
    rng = random.Random(21)
    items = [(n_words, generate_text(rng, n_words)) for n_words in range(4, 14)]
    cases = []
    for n_words, item in items:
        cases += [
            (item, True),
            (replace_words(rng, item, [1, n_words - 2]), n_words == 13),
        ]
        cases += [
            (replace_words(rng, item, [position]), n_words >= 7)
            for position in range(n_words)
        ]
    rows = [
        (
            i,
            f"{generate_text(rng, rng.choice([0, 3, 509]))} {text.upper()}, {generate_text(rng, i % 3)}",
        )
        for i, (text, _) in enumerate(cases)
    ]
    docs = documents(spark, rows)
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    retained_ids = {row.doc_id for row in decontaminate(docs, benchmark).collect()}
    assert retained_ids == {
        i for i, (_, is_contaminated) in enumerate(cases) if not is_contaminated
    }
    doc_keys = docs.select("doc_id", document_key().alias("document"))
    overlaps = doc_keys.join(find_overlaps(docs, benchmark), "document").drop(
        "document"
    )
    assert sort_rows(overlaps.collect()) == sort_rows(brute_force(rows, items))


def test_reports_items_below_minimum_length(spark, caplog):
    items = spark.createDataFrame(
        [(0, None), (1, "ka"), (3, "ka lo mi"), (4, "a b c d")], ITEMS_SCHEMA
    )
    docs = documents(spark, [(1, "ne ka lo mi su")])
    assert sort_rows(compute_contamination(docs, items).collect()) == [(1, False, 0, 0)]
    assert "3 benchmark items are too short to judge" in caplog.text
    skipped_items = decontamination.unjudged_items(items).select("item_id", "n_words")
    assert sort_rows(skipped_items.collect()) == [(0, 0), (1, 1), (3, 3)]
    permissive_seeds = SeedFamily(least_words=1)
    assert sort_rows(
        compute_contamination(docs, items, permissive_seeds).collect()
    ) == [(1, True, 2, 3)]


def test_removes_contaminated_rows_and_keeps_edge_case_rows(spark):
    item = generate_text(random.Random(9), 20)
    contaminated_rows = [(None, item), (-7, f"a {item}"), (5, item), (5, item)]
    docs = documents(spark, make_edge_case_rows() + contaminated_rows, clashing=True)
    items = spark.createDataFrame([(None, item)], ITEMS_SCHEMA)
    clean_docs = documents(spark, make_edge_case_rows(), clashing=True)
    assert sort_rows(decontaminate(docs, items).collect()) == sort_rows(
        clean_docs.collect()
    )
    expected = [(i, False, 0, 0) for i, _ in make_edge_case_rows()] + [
        (i, True, 1, 20) for i, _ in contaminated_rows
    ]
    assert sort_rows(compute_contamination(docs, items).collect()) == sort_rows(
        expected
    )


def test_empty_tables(spark):
    empty_items = spark.createDataFrame([], ITEMS_SCHEMA)
    assert decontaminate(documents(spark, [(1, "a b")]), empty_items).count() == 1
    assert compute_contamination(documents(spark, []), empty_items).collect() == []


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        SeedFamily(masks=("1111111",))
