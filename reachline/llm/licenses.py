"""License detection by ordered signature rules, with SQL functions only and without a shuffle.

A text is read as words, with A-Z in lower case. A rule's regular expression runs only on texts that
have all of its keywords, so most texts meet none of the rules. Where detections overlap, one that
lies within another is suppressed first, and among the rest the earlier rule wins.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from importlib import resources
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    col,
    exists,
    flatten,
    greatest,
    lit,
    lower,
    regexp_replace,
    rlike,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
    zip_with,
)

from reachline.functions.vectors import array_literal
from reachline.llm.columns import row_struct, words

# Everything in ASCII but letters and digits.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_LAST_GROUP = re.compile(r"\(([^()]*)\)([?*+]|\{[^}]*\})?(?=[^(]*$)")
_RULE_SCHEMA = "struct<rule int, label string, confidence double, regex string, keywords array<string>>"


class Rule(NamedTuple):
    """A ``pattern`` that matches whole lower-case words with single spaces between them."""

    label: str
    pattern: str
    confidence: float

    @property
    def keywords(self) -> list[str]:
        """The words that every match must hold: those outside all groups and repetitions."""
        outline, replaced = re.sub(r"\\.|\[.*?\]| [?*{]", ".", self.pattern), 1
        while replaced:
            outline, replaced = _LAST_GROUP.subn(_group_outline, outline)
        found = [word for word in outline.split() if _is_plain_word(word)]
        if not found or "|" in outline:
            raise ValueError(f"the rule {self.pattern!r} has no keyword")
        return found


def _group_outline(group: re.Match) -> str:
    """A group such as ``( old)?`` brings its own space, and leaves the word before it whole."""
    ends_word = group.string[group.end() :][:1] in ("", " ", ")")
    is_spaced = all(choice.startswith(" ") for choice in group[1].split("|"))
    return " ." if is_spaced and ends_word else "."


def _is_plain_word(word: str) -> bool:
    return not re.search(f"[{_SEPARATORS}]", word)


def load_standard_rules() -> list[Rule]:
    """The rules that come with the library, in falling priority."""
    listing = (resources.files(__package__) / "license_rules.txt").read_text("utf-8")
    rules, confidence = [], 1.0
    for line in listing.splitlines():
        if heading := re.match(r"\[(.*?)\]", line):
            confidence = float(heading[1])
        elif line and not line.startswith("#"):
            rules.append(Rule(*line.split(maxsplit=1), confidence))
    return rules


def scan_licenses(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``n_words`` and ``detections`` to every row, in place of columns with those names.

    A detection has its ``first_word`` and ``last_word`` (from 0), the ``rule`` (its place in
    ``rules``) with its ``label`` and ``confidence``, and whether it is ``suppressed``. They come in
    the order of the text. A null or empty text has no words and no detections.
    """
    by_trigger = defaultdict(list)
    for number, rule in enumerate(rules):
        regex = f"(?<![^ ])(?:{rule.pattern})(?![^ ])"
        entry = rule._asdict() | {
            "rule": number,
            "regex": regex,
            "keywords": rule.keywords,
        }
        by_trigger[max(rule.keywords, key=len)].append(entry)
    triggered = array_literal(by_trigger, f"map<string, array<{_RULE_SCHEMA}>>")
    keywords = array_literal(
        sorted({word for rule in rules for word in rule.keywords}), "array<string>"
    )

    # `lower` is fast but changes more than A-Z. That can only let more texts through the gate.
    lowered = words(lower("text"), f"[^{_SEPARATORS}]+")
    candidates = flatten(
        array_compact(transform("present", lambda word: triggered[word]))
    )
    gated = F.filter(
        candidates, lambda rule: size(array_except(rule.keywords, "present")) == 0
    )
    spaced = trim(regexp_replace("row.text", f"[{_SEPARATORS}]+", " "))
    plain = when(size("gated") > 0, translate(spaced, ascii_uppercase, ascii_lowercase))
    found = _let(
        plain,
        lambda text: flatten(
            transform("gated", lambda rule: _find_matches(text, rule))
        ),
    )
    scanned = col("row").withField("n_words", col("n_words"))
    return (
        docs.select(row_struct(), lowered.alias("words"))
        .withColumn("n_words", size("words").cast("long"))
        .withColumn("present", array_intersect("words", keywords))
        .withColumn("gated", gated)
        .withColumn("detections", _let(sort_array(found), _mark_suppressed))
        .select(scanned.withField("detections", col("detections")).alias("row"))
        .select("row.*")
    )


def _let(value: Column, body) -> Column:
    """``body(value)``, with the value computed once even where the body uses it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def _find_matches(text: Column, rule: Column) -> Column:
    """A rule's detections. Brackets, which no word can hold, mark the ends of its matches."""

    def places(marked: Column, bracket: str) -> Column:
        return array_compact(
            transform(marked, lambda word, i: when(word.contains(bracket), i))
        )

    def detection(first: Column, last: Column) -> Column:
        about = (rule[name].alias(name) for name in ("rule", "label", "confidence"))
        return struct(first.alias("first_word"), last.alias("last_word"), *about)

    bracketed = when(
        rlike(text, rule.regex), regexp_replace(text, rule.regex, lit("<$0>"))
    )
    return _let(
        split(bracketed.otherwise(""), " "),
        lambda marked: zip_with(places(marked, "<"), places(marked, ">"), detection),
    )


def _mark_suppressed(found: Column) -> Column:
    """Mark the ``suppressed`` among detections that are sorted by their first word."""
    # A rule starts at most one match per word, so detections further apart than this cannot
    # overlap.
    longest = array_max(
        transform(found, lambda one: one.last_word - one.first_word + 1)
    )
    reach = longest * size(array_distinct(found["rule"]))

    def contains(other: Column, one: Column) -> Column:
        is_same = (other.first_word == one.first_word) & (
            other.last_word == one.last_word
        )
        covers = (other.first_word <= one.first_word) & (
            other.last_word >= one.last_word
        )
        return covers & (~is_same | (other.rule < one.rule))

    def outranks(other: Column, one: Column) -> Column:
        overlaps = (other.first_word <= one.last_word) & (
            other.last_word >= one.first_word
        )
        return one.suppressed | (overlaps & ~other.suppressed & (other.rule < one.rule))

    def suppress(detections: Column, beats, reach: Column) -> Column:
        def judged(one: Column, i: Column) -> Column:
            near = F.slice(detections, greatest(i - reach, lit(0)) + 1, 2 * reach + 1)
            return one.withField(
                "suppressed", exists(near, lambda other: beats(other, one))
            )

        return transform(detections, judged)

    def in_two_steps(reach: Column) -> Column:
        return _let(
            suppress(found, contains, reach),
            lambda rest: suppress(rest, outranks, reach),
        )

    return _let(reach, in_two_steps)
