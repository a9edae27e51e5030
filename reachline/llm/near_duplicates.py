"""Near-duplicate detection using LSH banding of min-max hashes and exact verification.

Each distinct text is a graph *node*, so exact duplicates add no work. Nodes that share a band fall
into the same bucket, and all buckets with the same minimum node (the *leader*) form a candidate
group. Candidate pairs are never enumerated: each task receives the texts of a candidate group and
returns their connected components.

A candidate group too large for one task is split into blocks, with the leader replicated to each.
This connects a large cluster of near-duplicates in linear time. Nodes left outside the group's
largest component are then compared with every block, so splitting loses no edges. Texts that only
share boilerplate are pruned before that step, as they have too many unique shingles to match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from reachline.llm.batches import arrow_batch_udf, map_groups
from reachline.llm.columns import digest, to_utf8, row_struct
from reachline.llm.hashing import batch_texts
from reachline.llm.minmax import MinMaxHasher
from reachline.operators.components import find_connected_components
from reachline.operators.relational import Lookup, lookup_join, union_by_name
from reachline.session import materialize

# Minimum weight of a text, in shingles. This bounds the number of texts per block.
_MIN_WEIGHT = 1_000


def find_near_duplicate_groups(
    docs: DataFrame,
    hasher: MinMaxHasher = MinMaxHasher(),
    block_shingles: int = 200_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    The component id is the smallest ``doc_id`` in the connected component, and the row with that id
    is kept. Null texts and texts without words match nothing. Rows are matched on text only, so a
    duplicate id does not merge two groups and duplicate rows get the same result. Null ids are
    ignored unless the group has no other id. ``block_shingles`` only affects task size.
    """
    return _assign_components(docs, hasher, block_shingles).select(
        "doc_id",
        "n_shingles",
        "component_id",
        expr("doc_id <=> component_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    hasher: MinMaxHasher = MinMaxHasher(),
    block_shingles: int = 200_000,
) -> DataFrame:
    """Keep one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept exactly once, even if duplicated. Rows without words are
    always kept. The texts are joined to the survivor lookup once; only duplicated survivors need a
    second join.
    """
    components = materialize(_assign_components(docs, hasher, block_shingles))
    survivor_lookup = Lookup(
        _select_survivors(components.where("n_shingles > 0")), ["node"]
    )
    keyed = docs.select(row_struct(), digest(to_utf8("text")).alias("node"))
    has_min_id = "row.doc_id <=> component_id"
    joined = survivor_lookup.join(keyed, "left", components)
    survivors = [joined.where(f"winners IS NULL OR (winners = 1 AND {has_min_id})")]
    if not (tied_nodes := survivor_lookup.table.where("winners > 1")).isEmpty():
        tied_rows = lookup_join(keyed, tied_nodes, ["node"], "inner", components).where(
            has_min_id
        )
        survivors.append(tied_rows.dropDuplicates(["node"]))
    return union_by_name(survivors).select("row.*")


def _select_survivors(components: DataFrame) -> DataFrame:
    """Return ``component_id`` and ``winners`` for each ``node`` in a multi-row component.

    ``winners`` is non-zero for one node per component, and counts its rows with the smallest id.
    """
    nodes = components.groupBy("node", "root", "component_id").agg(
        F.count("*").alias("rows"), expr("count_if(doc_id <=> component_id) AS firsts")
    )
    groups = nodes.groupBy("root").agg(
        expr("min(if(firsts > 0, node, NULL)) AS first_node"),
        F.sum("rows").alias("members"),
    )
    return lookup_join(
        nodes, groups.where("members > 1"), ["root"], "inner", components
    ).selectExpr("node", "component_id", "if(node = first_node, firsts, 0) AS winners")


def _assign_components(
    docs: DataFrame, hasher: MinMaxHasher, block_shingles: int
) -> DataFrame:
    texts = docs.select(
        "doc_id", digest(to_utf8("text")).alias("node"), to_utf8("text").alias("data")
    )
    signatures = materialize(_sign(texts, hasher))
    members = materialize(_find_candidate_groups(signatures))
    nodes = members.select("node").distinct()
    candidates = lookup_join(texts, nodes, ["node"], "semi", sized_by=signatures).drop(
        "doc_id"
    )
    candidates = materialize(candidates.dropDuplicates(["node"]))
    roots = _find_components(members, candidates, hasher, block_shingles)
    doc_roots = materialize(_with_roots(signatures.drop("bands"), roots))
    min_ids = doc_roots.where("n_shingles > 0").groupBy("root")
    min_ids = min_ids.agg(F.min("doc_id").alias("first"), F.count("*").alias("rows"))
    joined = lookup_join(doc_roots, min_ids.where("rows > 1").drop("rows"), ["root"])
    return joined.withColumn("component_id", coalesce("first", "doc_id"))


def _sign(texts: DataFrame, hasher: MinMaxHasher) -> DataFrame:
    @arrow_batch_udf("n_shingles long, bands array<long>")
    def compute_signatures(data: pa.Array) -> pa.Array:
        sizes, band_keys = [], [np.empty(0, np.int64)]
        for batch in batch_texts(text.as_py() for text in data):
            shingle_sets = list(hasher.shingle_sets(batch))
            sizes += map(len, shingle_sets)
            band_keys.append(hasher.band_keys(filter(len, shingle_sets)).ravel())
        offsets = np.cumsum([0, *(hasher.bands if size else 0 for size in sizes)])
        bands = pa.ListArray.from_arrays(offsets, np.concatenate(band_keys))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), bands], ["n_shingles", "bands"]
        )

    return texts.withColumn("signed", compute_signatures("data")).select(
        "doc_id", "node", "signed.*"
    )


def _find_candidate_groups(signatures: DataFrame) -> DataFrame:
    """Return each ``node`` that shares a band, once per ``leader``, with its ``weight``."""
    weight = greatest("n_shingles", lit(_MIN_WEIGHT)).alias("weight")
    # Leaders are keyed by a 64-bit hash. A collision only merges two groups, so no match is lost.
    postings = signatures.dropDuplicates(["node"]).select(
        explode("bands").alias("band"), xxhash64("node").alias("short")
    )
    buckets = postings.groupBy("band").agg(
        F.min("short").alias("leader"), F.count("*").alias("nodes")
    )
    shared_buckets = materialize(buckets.where("nodes > 1").drop("nodes"))
    node_leaders = (
        postings.join(shared_buckets, "band").select("short", "leader").distinct()
    )
    nodes = signatures.select("node", xxhash64("node").alias("short"), weight).where(
        "n_shingles > 0"
    )
    return node_leaders.join(nodes.distinct(), "short").drop("short")


def _find_components(
    members: DataFrame, texts: DataFrame, hasher: MinMaxHasher, block_shingles: int
) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the minimum node in its component."""
    blocked = materialize(_with_blocks(members, block_shingles))
    is_leader = xxhash64("node") == col("leader")
    blocks = when(is_leader, _index_range(col("blocks"))).otherwise(array("block"))
    tiles = blocked.select(
        "leader", explode(blocks).alias("tile"), "node", col("node").alias("root")
    )
    roots = find_connected_components(_find_similarity_edges(tiles, texts, hasher))
    split_groups = blocked.where("blocks > 1")
    if split_groups.isEmpty():
        return roots
    unresolved = materialize(_find_unresolved_members(_with_roots(split_groups, roots)))
    if unresolved.isEmpty():
        return roots
    isolated = _find_isolated_nodes(texts.join(unresolved, "node", "semi"), hasher)
    candidates = materialize(
        unresolved.join(isolated, xxhash64("node") == col("short"), "anti")
    )
    edges = materialize(
        _find_similarity_edges(
            _build_comparison_tiles(candidates, block_shingles), texts, hasher
        )
    )
    return (
        roots
        if edges.isEmpty()
        else find_connected_components(union_by_name([roots, edges]))
    )


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return lookup_join(df, roots, ["node"]).withColumn("root", coalesce("root", "node"))


def _with_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Add the number of ``blocks`` per candidate group and each member's ``block`` index."""
    sizes = members.groupBy("leader").agg(
        ceil(F.sum("weight") / block_shingles).alias("blocks")
    )
    return (
        lookup_join(members, sizes.where("blocks > 1"), ["leader"])
        .fillna({"blocks": 1})
        .withColumn("block", pmod(xxhash64("node"), "blocks"))
    )


def _find_unresolved_members(split_groups: DataFrame) -> DataFrame:
    """Return members of multi-component groups, flagging those outside the largest by weight."""
    components = split_groups.groupBy("leader", "root").agg(
        F.sum("weight").alias("weight")
    )
    main_root = F.max(struct("weight", "root"))["root"].alias("main")
    unresolved = (
        components.groupBy("leader")
        .agg(main_root, F.count("*").alias("groups"))
        .where("groups > 1")
    )
    return lookup_join(split_groups, unresolved, ["leader"], "inner").selectExpr(
        "leader", "node", "root", "weight", "root != main AS is_outsider"
    )


def _find_isolated_nodes(texts: DataFrame, hasher: MinMaxHasher) -> DataFrame:
    """Return the ``short`` hash of each node with too few shared shingles to match any other."""

    @arrow_batch_udf("array<long>")
    def hash_shingles(data: pa.Array) -> pa.Array:
        shingle_sets = hasher.shingle_sets(text.as_py() for text in data)
        return pa.array(
            [hashes.view(np.int64) for hashes in shingle_sets], pa.list_(pa.int64())
        )

    shingled = texts.select(
        xxhash64("node").alias("short"), hash_shingles("data").alias("shingles")
    )
    unique_shingles = (
        shingled.selectExpr(
            "short", "size(shingles) AS size", "explode_outer(shingles) AS shingle"
        )
        .groupBy("shingle")
        .agg(
            F.min("short").alias("short"),
            F.min("size").alias("size"),
            F.count("*").alias("n"),
        )
        .where("n = 1")
    )
    unique_counts = unique_shingles.groupBy("short", "size").count()
    return unique_counts.where(
        f"100 * (size - count) < {hasher.percent}L * size"
    ).select("short")


def _build_comparison_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles pairing each block of ``is_outsider`` members with every block of their group."""
    shape = members.groupBy("leader").agg(
        ceil(expr("sum(if(is_outsider, weight, 0))") / block_shingles).alias("height"),
        ceil(F.sum("weight") / block_shingles).alias("width"),
    )
    row = "pmod(xxhash64(node), height)"
    column = "pmod(xxhash64(node), width)"
    col_tiles = f"transform(sequence(0, height - 1), r -> r * width + {column})"
    row_tiles = f"transform(sequence(0, width - 1), c -> {row} * width + c)"
    tile = f"explode(if(is_outsider, array_union({col_tiles}, {row_tiles}), {col_tiles})) AS tile"
    with_shape = lookup_join(members, shape.where("height > 0"), ["leader"], "inner")
    return with_shape.selectExpr("leader", tile, "node", "root")


def _find_similarity_edges(
    tiles: DataFrame, texts: DataFrame, hasher: MinMaxHasher
) -> DataFrame:
    """Return edges between the ``root`` values of similar texts, per ``leader`` and ``tile``."""

    def find_edges(batch: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        shingles = list(hasher.shingle_sets(batch["data"].to_pylist()))
        roots = batch["root"].combine_chunks().dictionary_encode()
        old_labels = roots.indices.to_numpy()
        new_labels = np.concatenate(
            [
                hasher.components(shingles[i:j], old_labels[i:j])
                for i, j in zip(bounds, bounds[1:])
            ]
        )
        endpoints = (
            roots.dictionary.take(labels[old_labels != new_labels])
            for labels in (old_labels, new_labels)
        )
        yield pa.record_batch(list(endpoints), ["node", "root"])

    tile_texts = tiles.join(texts, "node").select(
        xxhash64("leader", "tile").alias("tile"), "root", "data"
    )
    return map_groups(tile_texts, "tile", find_edges, "node binary, root binary")
