"""Mixing sources to target weights in fixed-length blocks, with SQL functions only.

1. `capped_targets` turns weights into a number of tokens per source.
2. `pack` lays each source's documents end to end, which cuts them into numbered blocks.
3. `draw_blocks` draws how many slots of every output shard each source fills, and sends those slots
   through a pseudorandom permutation of the source's blocks, a new one for every epoch.
4. `join_blocks` joins the slots by block number to the pieces of documents in them.

A null source is a source like any other. Documents without tokens are never drawn, repeated rows
count separately, and empty input gives an empty mix. Only the seed decides the outcome.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reachline.llm.columns import document_key, row_struct, words
from reachline.llm.offsets import with_offsets
from reachline.operators.history import History, running_total
from reachline.operators.relational import lookup_join
from reachline.session import materialize, get_shuffle_partitions

_SHUFFLE_ROUNDS = 32
# Draws are generated in lots of this size, so that a dominant source is spread over many tasks.
_LOT = 256


@dataclass(frozen=True)
class Mix:
    """A drawn mix of ``docs``, whose tokens are their words. No text has been moved yet."""

    docs: DataFrame
    targets: DataFrame
    packed: DataFrame
    pieces: DataFrame

    @classmethod
    def draw(
        cls,
        docs: DataFrame,
        weights: Mapping[str | None, float] | Sequence[float],
        total_share: float = 1.0,
        max_epochs: float = 4.0,
        block_tokens: int = 1024,
        shard_blocks: int = 4096,
        seed: int = 0,
    ) -> "Mix":
        """Mix rows of ``doc_id``, ``text`` and ``source`` to the `capped_targets`.

        ``weights`` either names the sources, and leaves out the others, or is a sequence that
        repeats over the sources in code-point order, null last.
        """
        size = F.size(words("text")).cast("long").alias("size")
        sized = materialize(docs.select("doc_id", *_key_columns(), size))
        sources = materialize(
            sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        targets = allocate_capped_targets(
            materialize(_with_weights(sources, weights)), total_share, max_epochs
        )
        packed = pack_documents(sized, seed)
        draws = sample_blocks(targets, block_tokens, shard_blocks, seed)
        return cls(
            docs, targets, packed, join_blocks(packed, materialize(draws), block_tokens)
        )

    def ledger(self) -> DataFrame:
        """Per row: ``doc_id``, ``size``, ``source_size``, ``target`` and the words ``taken``."""
        place = ["document", "source", "start"]
        taken = self.pieces.groupBy(*place).agg(F.sum("length").alias("taken"))
        return (
            lookup_join(self.packed, self.targets, ["source"], "inner")
            .join(taken, place, "left")
            .selectExpr(
                "doc_id", "size", "source_size", "target", "nvl(taken, 0) AS taken"
            )
        )

    def blocks(self) -> DataFrame:
        """The training data: the ``source`` and the ``tokens`` of every ``shard`` and ``slot``."""
        place = struct("shard", "slot", "start", "first_token", "length")
        wanted = self.pieces.groupBy("document", "source").agg(
            collect_list(place).alias("places")
        )
        part = "slice(tokens, place.first_token + 1, place.length) AS part"
        in_order = sort_array(collect_list(struct("place.start", "part")))
        return (
            self._with_rows(wanted)
            .select(
                "row.source",
                "places",
                explode(array(words("row.text"))).alias("tokens"),
            )
            .selectExpr(
                "source",
                f"inline(transform(places, place -> (place AS place, {part})))",
            )
            .groupBy("place.shard", "place.slot", "source")
            .agg(flatten(in_order["part"]).alias("tokens"))
        )

    def documents(self) -> DataFrame:
        """The mix in whole rows of ``docs``: each as often as its middle word is drawn."""
        middles = self.pieces.where(
            "size div 2 BETWEEN first_token AND first_token + length - 1"
        )
        counted = self._with_rows(middles.groupBy("document", "source").count())
        return counted.selectExpr("row", "explode(sequence(1, count))").select("row.*")

    def _with_rows(self, wanted: DataFrame) -> DataFrame:
        keys = ["document", "source"]
        return (
            self.docs.select(row_struct(), *_key_columns())
            .dropDuplicates(keys)
            .join(wanted, keys)
        )


def _source_key(source: Column) -> Column:
    """A key that is never null and sorts like the source, with null last."""
    return coalesce(concat(lit("+"), source), lit("-"))


def _key_columns() -> list[Column]:
    return [
        document_key().alias("document"),
        _source_key(col("source")).alias("source"),
    ]


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = array(*[_source_key(lit(name)) for name in weights])
        by_key = map_from_arrays(
            keys, lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn("weight", coalesce(by_key[col("source")], lit(0.0)))
    numbered = History.of(sources, [], ["source"]).scan(number=running_total("1")).rows
    weight = get(
        lit([float(weight) for weight in weights]), (col("number") - 1) % len(weights)
    )
    return numbered.withColumn("weight", weight).drop("number")


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Where a pseudorandom permutation of 0 .. ``size`` - 1, chosen by ``key``, sends ``index``.

    This is the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which fits any size.
    """

    def swap_or_not(position: Column, step: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, step), size) - position, size)
        swaps = xxhash64(key, step, greatest(position, partner)) < 0
        return when(swaps, partner).otherwise(position)

    return aggregate(lit(list(range(_SHUFFLE_ROUNDS))), index.cast("long"), swap_or_not)


def allocate_capped_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` to rows of ``source``, ``source_size`` and ``weight``.

    The targets share ``total_share`` times all sizes by weight. None exceeds ``max_epochs`` times
    its source's size; the excess goes to the others, again by weight, as far as they have room.
    """
    size, weight = sources.selectExpr(
        "nvl(sum(source_size), 0)", "nvl(sum(weight), 0)"
    ).first()
    cap = col("source_size") * float(max_epochs)
    # Sources fill up in the order of cap per weight. Supposing that all before a given one are
    # full gives a level of tokens per weight for the rest, and the highest of these is right.
    rooms = sources.where("weight > 0").withColumn("room", cap / col("weight"))
    filled = History.of(rooms, [], ["room", "source"])
    filled = filled.scan(
        sizes=running_total("source_size"), weights=running_total("weight")
    )
    tokens_left = total_share * size - (col("sizes") * float(max_epochs) - cap)
    weight_left = weight - col("weights") + col("weight")
    level = filled.rows.agg(F.max(tokens_left / weight_left)).first()[0] or 0.0
    return sources.withColumn("target", least(cap, col("weight") * level))


def pack_documents(sized: DataFrame, seed: int = 0) -> DataFrame:
    """Add to rows of ``document`` (a key), ``source`` and ``size`` the ``start`` in the source."""
    return materialize(
        with_offsets(sized, "source", ["document"], col("size"), "start", seed)
    )


def sample_blocks(
    targets: DataFrame, block_tokens: int, shard_blocks: int, seed: int = 0
) -> DataFrame:
    """One row per ``shard`` and ``slot``: its ``source``, ``epoch``, ``block`` and ``tokens``.

    Each source gives its ``target``, rounded to a whole token. For that its short last block comes
    last in every epoch and its final draw is cut short. No block is drawn twice in an epoch.
    """
    quotas = materialize(
        targets.selectExpr("source", "source_size", "bigint(round(target)) AS quota")
        .where("quota > 0")
        .withColumn(
            "blocks", expr(f"(source_size + {block_tokens - 1}) div {block_tokens}")
        )
        .withColumn(
            "rest",
            expr(f"(quota % source_size + {block_tokens - 1}) div {block_tokens}"),
        )
        .withColumn("draws", expr("quota div source_size * blocks + rest"))
    )
    total = quotas.selectExpr("nvl(sum(draws), 0)").first()[0]
    counts = materialize(_sample_source_counts(quotas, total, shard_blocks, seed))
    # These few rows are about to be multiplied, so their tasks must not be merged for being small.
    draws = (
        lookup_join(counts, quotas, ["source"], "inner")
        .repartition(get_shuffle_partitions(counts.sparkSession), "shard", "source")
        .withColumn("nth", explode(sequence(lit(0), col("count") - 1)))
        .withColumn("epoch", expr("(first_draw + nth) div blocks"))
        .withColumn("index", expr("(first_draw + nth) % blocks"))
    )
    index = col("index")
    full_blocks = expr(f"source_size div {block_tokens}")
    block = permute_index(index, full_blocks, xxhash64(lit(seed), "source", "epoch"))
    slots = least(lit(shard_blocks), total - col("shard") * shard_blocks)
    slot = permute_index(
        col("first_slot") + col("nth"), slots, xxhash64(lit(seed), "shard")
    )
    epoch_tokens = expr("least(source_size, quota - epoch * source_size)")
    return draws.select(
        "shard",
        slot.alias("slot"),
        "source",
        "epoch",
        when(index < full_blocks, block).otherwise(index).alias("block"),
        least(lit(block_tokens), epoch_tokens - index * block_tokens).alias("tokens"),
    )


def _sample_source_counts(
    quotas: DataFrame, total: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Per ``shard`` and ``source``: the ``count`` of slots, its ``first_slot`` and ``first_draw``.

    The counts are multinomial with the targets as odds, conditioned on each source's total, so that
    even a small source meets its target: every draw is a ticket, and the tickets are shuffled.
    """
    tickets = History.of(quotas, [], ["source"]).scan(end=running_total("draws")).rows
    position = permute_index(col("ticket"), lit(max(total, 1)), lit(seed))

    def total_before(key: str, order: str) -> Column:
        return F.sum("count").over(Window.partitionBy(key).orderBy(order)) - col(
            "count"
        )

    return (
        tickets.selectExpr(
            "source", "end", f"explode(sequence(end - draws, end - 1, {_LOT})) AS lot"
        )
        .repartition(get_shuffle_partitions(quotas.sparkSession), "lot")
        .selectExpr(
            "source", f"explode(sequence(lot, least(lot + {_LOT}, end) - 1)) AS ticket"
        )
        .select("source", position.alias("position"))
        .groupBy(expr(f"position div {shard_blocks}").alias("shard"), "source")
        .count()
        .withColumn("first_draw", total_before("source", "shard"))
        .withColumn("first_slot", total_before("shard", "source"))
    )


def join_blocks(packed: DataFrame, draws: DataFrame, block_tokens: int) -> DataFrame:
    """The mix: one row per piece of a document in a drawn block.

    A piece has the columns of both inputs, its ``first_token`` in the document and its ``length``.
    The pieces of a slot follow each other in the order of ``start``.
    """
    blocks = (
        f"sequence(start div {block_tokens}, (start + size - 1) div {block_tokens})"
    )
    block_start = col("block") * block_tokens
    first = greatest("start", block_start)
    end = least(col("start") + col("size"), block_start + col("tokens"))
    return (
        packed.where("size > 0")
        .withColumn("block", explode(expr(blocks)))
        .join(draws.hint("merge"), ["source", "block"])
        .withColumns({"first_token": first - col("start"), "length": end - first})
        .where("length > 0")
        .drop("tokens")
    )
