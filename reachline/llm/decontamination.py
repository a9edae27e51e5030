"""Detect benchmark contamination in training text using spaced seeds and Spark SQL functions only.

A document *overlaps* a benchmark item if the two match over a window of consecutive words with at
most a few substitutions. A seed is a hash of the words selected by a mask such as ``1101011``, so
it ignores substitutions at the 0 positions. With a lossless mask family (Kucherov, Noe and
Roytberg, 2005), every overlap has at least one matching seed. Both sides are joined on the seed and
each candidate is verified against its context, which is equivalent to comparing all window pairs.

An item shorter than the window is compared over its full length and must reach the same match
ratio. Its seeds are contiguous and short enough that at least one contains no substitution.

Words are case-insensitive runs of letters and digits. Null and empty texts have no words. Items
short enough to match by chance are skipped and reported: see `unjudged_items`.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_repeat,
    broadcast,
    col,
    collect_set,
    concat,
    count_distinct,
    expr,
    flatten,
    least,
    lit,
    lower,
    size,
    struct,
    transform,
    xxhash64,
)

from reachline.llm.columns import document_key, row_struct, words
from reachline.operators.relational import lookup_join, union_by_name
from reachline.session import BROADCAST_BYTES, materialize

logger = logging.getLogger(__name__)

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Split texts into overlapping chunks so that seed rows never carry a long text in full.
_CHUNK_WORDS = 512
_CELL_BYTES = 16


def _mask_positions(mask: str) -> list[int]:
    """Return the offsets of the mask's 1 bits, relative to the first one."""
    return [i for i, bit in enumerate(mask.strip("0")) if bit == "1"]


@dataclass(frozen=True)
class SeedFamily:
    """Spaced-seed masks that detect every ``window``-word match with at most ``substitutions``.

    Items need at least ``least_words`` words to be distinguishable from common phrases.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11101111", "110101111", "11110010011")
    least_words: int = 4

    def __post_init__(self):
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "a window has up to 32 words, and more words than substitutions"
            )
        if self.least_words < 1:
            raise ValueError("an item needs at least one word to be matched")
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(
                all(shift + offset not in mismatches for offset in offsets)
                for offsets in map(_mask_positions, self.masks)
                for shift in range(self.window - offsets[-1])
            ):
                raise ValueError(f"no mask survives substitutions at {mismatches}")

    def needed(self, span: int) -> int:
        """Return how many of ``span`` words must match: the full-window ratio, rounded up."""
        return span - span * self.substitutions // self.window

    def masks_for(self, span: int) -> tuple[str, ...]:
        """Return masks that guarantee a seed hit whenever enough of ``span`` words match."""
        if span == self.window:
            return self.masks
        return ("1" * (span // (span - self.needed(span) + 1)),)


def unjudged_items(items: DataFrame, family: SeedFamily = SeedFamily()) -> DataFrame:
    """Return ``item_id``, ``text`` and ``n_words`` for items that are too short to match."""
    word_counts = items.select(
        "item_id", "text", size(_tokenize_text()).alias("n_words")
    )
    return word_counts.where(col("n_words") < family.least_words).distinct()


def find_overlaps(
    docs: DataFrame, items: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Return one row per overlapping ``document`` key, ``item_id`` and alignment.

    ``first_word`` and ``last_word`` are the zero-based bounds of the overlap in the document, and
    ``matched_words`` counts the words in that range that match the item. Duplicate rows count once.
    Logs a warning if there are any `unjudged_items`.
    """
    if num_skipped := unjudged_items(items, family).count():
        logger.warning(
            "%d benchmark items are too short to judge; see unjudged_items", num_skipped
        )
    item_seeds, masks = _build_item_seeds(items, family)
    doc_seeds = _extract_seeds(
        docs.select(document_key().alias("id"), "text"), family.window, masks
    )
    radius = family.window - 1
    # Bit i of `agree` is set if both contexts have the same word at position i.
    match_flags = (
        "reverse(zip_with(context, item_context, (own, theirs) -> own = theirs))"
    )
    match_bits = f"aggregate({match_flags}, 0L, (bits, is_equal) -> 2 * bits + if(is_equal, 1, 0))"
    windows = ", ".join(
        f"{((1 << family.window) - 1) << start}L" for start in range(family.window)
    )
    window_bits = "if(bit_count(agree & window) >= needed, agree & window, 0)"
    verified_bits = (
        f"aggregate(array({windows}), 0L, (bits, window) -> bits | {window_bits})"
    )
    context_positions = f"sequence(position - {radius}, position + {radius})"
    matched_positions = (
        f"filter({context_positions}, (word, place) -> getbit(verified, place) = 1)"
    )
    return (
        lookup_join(
            materialize(_bloom_filter_seeds(doc_seeds, item_seeds)),
            item_seeds,
            ["seed"],
            "inner",
        )
        # Generators stop Spark from inlining these expressions into the loops that use them.
        .withColumn("agree", expr(f"explode(array({match_bits}))"))
        .withColumn(
            "verified", expr(f"explode(array_remove(array({verified_bits}), 0L))")
        )
        .withColumn("matched", expr(matched_positions))
        .groupBy(
            col("id").alias("document"), "item_id", expr("position - item_position")
        )
        .agg(array_distinct(flatten(collect_set("matched"))).alias("matched"))
        .select(
            "document",
            "item_id",
            array_min("matched").alias("first_word"),
            array_max("matched").alias("last_word"),
            size("matched").alias("matched_words"),
        )
    )


def compute_contamination(
    docs: DataFrame, items: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and number of overlapping items.

    ``matched_words`` is the size of the largest overlap, or 0. Null IDs are treated as regular IDs.
    """
    overlaps = find_overlaps(docs, items, family).groupBy("document")
    overlaps = overlaps.agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max("matched_words").cast("long").alias("matched_words"),
    )
    keyed_docs = docs.select("doc_id", document_key().alias("document"))
    return lookup_join(keyed_docs, overlaps, ["document"]).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "nvl(matched_words, 0) AS matched_words",
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Drop rows that overlap any benchmark item, preserving all columns."""
    contaminated_keys = find_overlaps(docs, items, family).select("document").distinct()
    keyed_docs = docs.select(row_struct(), document_key().alias("document"))
    return lookup_join(keyed_docs, contaminated_keys, ["document"], "anti").select(
        "row.*"
    )


def _tokenize_text() -> Column:
    return words(lower("text"), _WORD_PATTERN)


def _build_item_seeds(
    items: DataFrame, family: SeedFamily
) -> tuple[DataFrame, list[str]]:
    """Return the item seeds, each with its match threshold ``needed``, and the masks used.

    Masks are added only for item lengths that occur, so there is no overhead without short items.
    """
    texts = items.select(col("item_id").alias("id"), "text")
    texts = texts.where(size(_tokenize_text()) >= family.least_words)
    item_span = least(size(_tokenize_text()), lit(family.window))
    spans = {
        family.window,
        *(span for (span,) in texts.select(item_span).distinct().collect()),
    }

    def build_span_seeds(span: int) -> DataFrame:
        span_texts = texts.where(item_span == span).distinct()
        seeds = _extract_seeds(span_texts, family.window, family.masks_for(span))
        item_seeds = seeds.toDF("item_id", "item_position", "item_context", "seed")
        return item_seeds.withColumn("needed", lit(family.needed(span)))

    masks = {mask for span in spans for mask in family.masks_for(span)}
    return materialize(union_by_name(map(build_span_seeds, spans))), sorted(masks)


def _bloom_filter_seeds(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Prefilter document seeds with a Bloom filter of the item seeds to reduce shuffle volume.

    The filter is a table of 64-bit cells capped at the broadcast limit. A very large benchmark
    saturates it, which sends more false positives to the exact join but never drops a match.
    """
    num_cells = max(
        min(
            2 * item_seeds.count(),
            BROADCAST_BYTES.get(item_seeds.sparkSession) // _CELL_BYTES,
        ),
        1,
    )
    cell = f"pmod(shiftright(seed, 24), {num_cells})"
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {n}) & 63))" for n in range(0, 24, 6)
    )
    bloom_filter = item_seeds.groupBy(expr(f"{cell} AS cell")).agg(
        expr(f"bit_or({bits}) AS filled")
    )
    might_contain = expr(f"cell = {cell} AND (({bits}) & ~filled) = 0")
    return doc_seeds.join(broadcast(bloom_filter), might_contain, "semi")


def _extract_seeds(texts: DataFrame, window: int, masks: Iterable[str]) -> DataFrame:
    """Explode ``id`` and ``text`` rows into each ``seed`` with its ``position`` and ``context``.

    The context holds the hash of every word that can share a window with the seed's first word.
    """
    radius = window - 1
    padding = array_repeat(lit(None).cast("long"), radius)
    hashes = concat(padding, transform(_tokenize_text(), lambda w: xxhash64(w)))
    chunk = f"slice(hashes, start + 1, {_CHUNK_WORDS + 2 * radius}) AS stretch"
    chunk_starts = f"sequence(0, size(hashes) - {radius}, {_CHUNK_WORDS})"
    context = f"slice(stretch, i + 1, {2 * radius + 1}) AS context"
    seed_exprs = []
    for mask in masks:
        offsets = _mask_positions(mask)
        in_bounds = f"i + {radius + offsets[-1]} < size(stretch)"
        selected_hashes = ", ".join(
            f"stretch[i + {radius + offset}]" for offset in offsets
        )
        seed_exprs.append(
            f"if({in_bounds}, xxhash64({int(mask, 2)}, {selected_hashes}), NULL)"
        )
    return (
        texts.select("id", hashes.alias("hashes"))
        .selectExpr(
            "id",
            f"inline(transform({chunk_starts}, start -> struct(start AS start, {chunk})))",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, least({_CHUNK_WORDS - 1}, size(stretch) - {radius}))) AS i",
        )
        .selectExpr("*", f"explode(array({', '.join(seed_exprs)})) AS seed")
        .where("seed IS NOT NULL")
        .selectExpr("id", "start + i AS position", context, "seed")
    )
