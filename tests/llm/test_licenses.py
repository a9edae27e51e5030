import random
import re

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from reachline.llm import jobs
from reachline.llm.licenses import Rule, scan_licenses, load_standard_rules
from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
)

RULES = load_standard_rules()

# Synthetic license notices mapped to their expected unsuppressed labels.
NOTICES = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "See the GNU Lesser General\nPublic License, version 2.1.": ["lgpl-2.1"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "https://creativecommons.org/licenses/by-nc-nd/3.0/": ["cc-by-nc-nd"],
    "Copyright (c) 2031 Nobody. ALL RIGHTS RESERVED": ["copyright", "reserved"],
    "MIT License or Apache License, Version 2.0": ["mit", "apache-2.0"],
    "Er kam mit dem Zug; the license was lost by a cc.": [],
    "acc by, cc byé, all rights reserved": [],
}


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force(text, rules):
    """Return reference detections by applying every rule and checking all pairs for suppression."""
    normalized = " ".join(tokenize(text))
    matches = sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized)
    )
    outermost = [
        (a, b, r)
        for a, b, r in matches
        if not any(
            c <= a and b <= d and ((c, d) != (a, b) or s < r) for c, d, s in matches
        )
    ]
    unsuppressed = [
        (a, b, r)
        for a, b, r in outermost
        if not any(c <= b and a <= d and s < r for c, d, s in outermost)
    ]
    return [(*detection, detection not in unsuppressed) for detection in matches]


def detections(row):
    return [
        (match.first_word, match.last_word, match.rule, match.suppressed)
        for match in row.detections
    ]


def test_assigns_most_specific_label_to_notices(spark):
    scanned = scan_licenses(documents(spark, list(enumerate(NOTICES))), RULES)
    assert len(RULES) > 200 and not uses_python_udf(scanned)
    for row in scanned.collect():
        assert [
            match.label for match in row.detections if not match.suppressed
        ] == NOTICES[row.text]


def test_scan_matches_brute_force_including_edge_cases(spark):
    rng = random.Random(1)
    mixed_rows = [
        (i, " ".join(rng.choices([*NOTICES, generate_text(rng, 3)], k=8)))
        for i in range(30)
    ]
    rows = mixed_rows + make_edge_case_rows(5_000)
    scanned = scan_licenses(documents(spark, rows, clashing=True), RULES).collect()
    assert len(scanned) == len(rows) and {row.words for row in scanned} == {"words"}
    for row in scanned:
        assert (row.n_words, detections(row)) == (
            len(tokenize(row.text)),
            brute_force(row.text, RULES),
        )
    assert scan_licenses(documents(spark, []), RULES).collect() == []


def test_rule_priority_resolves_overlaps_after_containment(spark):
    rules = [
        Rule(pattern, pattern, 1.0)
        for pattern in ("b", "a b", "b c", "c a( a)?", "a b", "a c b")
    ]
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices("abc", k=60))) for i in range(30)]
    for row in scan_licenses(documents(spark, rows), rules).collect():
        assert detections(row) == brute_force(row.text, rules)


@settings(
    max_examples=5,
    deadline=None,
    suppress_health_check=list(HealthCheck),
    phases=[Phase.generate],
)
@given(st.data())
def test_every_match_contains_its_rule_keywords(data):
    for rule in RULES:
        assert set(rule.keywords) <= set(
            data.draw(st.from_regex(rule.pattern, fullmatch=True)).split()
        )


@pytest.mark.parametrize("pattern", ["(a|b)", "a|b", "gpl ?3", "licen[sc]e"])
def test_rejects_rule_without_required_keyword(spark, pattern):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [Rule("any", pattern, 1.0)])


def test_report_includes_base_phrases_nested_in_other_detections(spark, tmp_path):
    rows = [
        (1, "x CC BY-NC 4.0, all rights reserved"),
        (2, None),
        (3, "cc by " * 20_000),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(map(tuple, jobs.license_report(spark, str(tmp_path)).collect())) == [
        (1, 9, 2, 1, 6, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 0.9),
        (2, 0, 0, None, None, "", "", 0.0),
        (3, 40_000, 20_000, 0, 39_998, "cc-by", "cc-by", 0.5),
    ]
