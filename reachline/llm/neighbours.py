"""Approximate inner-product search with a permutation index (Amato and Savino, 2008).

Each vector is represented by its nearest pivots, ordered by cosine similarity. The index is split
into shards, each with one posting list per pivot. A query reads the posting lists of its pivots,
ranks the shard by Spearman footrule distance, and reranks the closest by exact inner product.

The rerank depth is adaptive. Each task runs a brute-force search on a sample of its queries to find
the depth that reaches the target recall, so difficult data costs run time rather than accuracy.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, desc, inline, row_number, xxhash64

from reachline.llm.batches import arrow_batch_udf, map_groups
from reachline.operators.relational import union_by_name
from reachline.session import materialize, get_shuffle_partitions

_TRIAL_QUERIES = 32
_VECTORS_PER_BATCH = 1024


@dataclass(frozen=True)
class PermutationIndex:
    """An index of ``pivots`` and one materialized row per vector, ranking its ``nearest`` pivots.

    Rows with a null id are excluded, as are vectors that are null, all zero, or contain a null or
    non-finite value. Duplicate ids are deduplicated by keeping the greatest vector. Shorter vectors
    are zero-padded for comparison.
    """

    pivots: np.ndarray
    prefix: int
    entries: DataFrame
    size: int

    @classmethod
    def build(
        cls, vectors: DataFrame, num_pivots: int = 1024, prefix: int = 64
    ) -> "PermutationIndex":
        """Index rows of ``vec_id`` and ``embedding``, sampling ``num_pivots`` of them as pivots."""
        valid = materialize(_filter_valid_vectors(vectors))
        size, dim = valid.selectExpr("count(*)", "nvl(max(size(embedding)), 1)").first()
        sample = valid.orderBy(xxhash64("vec_id"), "vec_id").limit(num_pivots).toArrow()
        pivots = np.unique(
            _to_matrix(sample["embedding"].combine_chunks(), dim), axis=0
        )
        pivots /= np.abs(pivots).max(axis=1, keepdims=True)
        pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
        prefix = min(prefix, len(pivots))
        return cls(
            pivots,
            prefix,
            materialize(_with_nearest_pivots(valid, pivots, prefix)),
            size,
        )

    def search(
        self, queries: DataFrame, k: int, recall: float = 0.97, block_rows: int = 8192
    ) -> DataFrame:
        """Return the top ``k`` per query: ``query_id``, ``rank``, ``vec_id`` and exact ``score``.

        The entry with the query's own id is excluded, and ties go to the smaller ``vec_id``. Each
        task processes about ``block_rows`` entries and the same number of queries.
        """
        queries = materialize(
            _with_nearest_pivots(
                _filter_valid_vectors(queries), self.pivots, self.prefix
            )
        )
        shards, blocks = (
            max(math.ceil(n / block_rows), 1) for n in (self.size, queries.count())
        )
        shard = f"pmod(xxhash64(vec_id), {shards})"
        block = f"pmod(xxhash64(vec_id), {blocks})"
        entry_tiles = f"sequence({shard}, {shards * blocks - 1}, {shards})"
        query_tiles = f"sequence({block} * {shards}, ({block} + 1) * {shards} - 1)"
        tiles = union_by_name(
            df.selectExpr(
                "*", f"explode({tile_ids}) AS tile", f"{df is queries} AS is_query"
            )
            for df, tile_ids in ((self.entries, entry_tiles), (queries, query_tiles))
        )
        num_pivots, dim = self.pivots.shape

        def search_tiles(
            batch: pa.Table, bounds: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            for tile in (batch[start:end] for start, end in zip(bounds, bounds[1:])):
                is_query = tile["is_query"].to_numpy()
                if is_query.any() and not is_query.all():
                    index = _IndexShard(
                        *_unpack_rows(tile.filter(~is_query), dim), num_pivots
                    )
                    yield index.search(
                        *_unpack_rows(tile.filter(is_query), dim), k, recall
                    )

        schema = "query_id long, vec_id array<long>, score array<double>"
        num_tasks = min(
            4 * shards * blocks, get_shuffle_partitions(queries.sparkSession)
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            map_groups(tiles, "tile", search_tiles, schema, num_tasks)
            .select("query_id", inline(arrays_zip("vec_id", "score")))
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .where(col("rank") <= k)
        )


class _IndexShard:
    """An in-memory shard of the index, with one posting list per pivot."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, nearest: np.ndarray, num_pivots: int
    ):
        self.ids = ids
        self.vectors = vectors
        self.prefix = nearest.shape[1]
        postings = np.argsort(nearest.ravel(), kind="stable")
        self.file_sizes = np.bincount(nearest.ravel(), minlength=num_pivots)
        split_points = np.cumsum(self.file_sizes)[:-1]
        self.members = np.split(postings // self.prefix, split_points)
        self.places = np.split((postings % self.prefix).astype(np.int16), split_points)

    def search(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        nearest: np.ndarray,
        k: int,
        recall: float,
    ) -> pa.RecordBatch:
        queries = list(zip(ids, vectors, nearest))
        depth = self._depth(
            queries[:: math.ceil(len(queries) / _TRIAL_QUERIES)], k, recall
        )
        neighbour_ids, scores = [], []
        for query_id, vector, pivots in queries:
            distances = self.footrule(pivots)
            candidates = np.flatnonzero(
                distances <= np.partition(distances, depth)[depth]
            )
            top_k, products = self._rerank(candidates, query_id, vector, k)
            neighbour_ids.append(self.ids[top_k])
            scores.append(products)
        return pa.record_batch(
            [ids, pa.array(neighbour_ids), pa.array(scores)],
            ["query_id", "vec_id", "score"],
        )

    def footrule(self, pivots: np.ndarray) -> np.ndarray:
        """Return each entry's footrule distance, giving unlisted pivots the rank ``prefix``."""
        members = np.concatenate([self.members[pivot] for pivot in pivots])
        entry_ranks = np.concatenate([self.places[pivot] for pivot in pivots])
        query_ranks = np.repeat(
            np.arange(self.prefix, dtype=np.int16), self.file_sizes[pivots]
        )
        overlap = np.bincount(
            members, self.prefix - np.maximum(query_ranks, entry_ranks), len(self.ids)
        )
        return self.prefix * (self.prefix + 1) - 2 * overlap

    def _rerank(
        self, candidates: np.ndarray, query_id: int, vector: np.ndarray, k: int
    ) -> tuple:
        candidates = candidates[self.ids[candidates] != query_id]
        # Unlike matmul, einsum sums every row in the same order, so equal vectors tie exactly.
        products = np.einsum("ij,j->i", self.vectors[candidates], vector)
        top_k = np.argsort(-products, kind="stable")[:k]
        return candidates[top_k], products[top_k]

    def _depth(self, sample_queries: list[tuple], k: int, recall: float) -> int:
        """Estimate the rerank depth (footrule rank) needed to reach the target ``recall``."""
        ranks = [0]
        for query_id, vector, pivots in sample_queries:
            ground_truth, _ = self._rerank(
                np.arange(len(self.ids)), query_id, vector, k
            )
            distances = self.footrule(pivots)
            ranks.extend(np.searchsorted(np.sort(distances), distances[ground_truth]))
        return min(
            max(int(np.quantile(ranks, recall, method="higher")), 2 * k),
            len(self.ids) - 1,
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> nvl(abs(x) < double('inf'), false))"
    return (
        vectors.select(col("vec_id").cast("long"), "embedding")
        .where(f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)")
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding or truncating each row to ``dim``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dim]


def _with_nearest_pivots(
    vectors: DataFrame, pivots: np.ndarray, prefix: int
) -> DataFrame:
    @arrow_batch_udf("array<int>")
    def find_nearest_pivots(embeddings: pa.Array) -> pa.Array:
        pivot_lists = []
        for start in range(0, len(embeddings), _VECTORS_PER_BATCH):
            batch = _to_matrix(
                embeddings[start : start + _VECTORS_PER_BATCH], pivots.shape[1]
            )
            distances = batch @ -pivots.T
            nearest = np.argpartition(distances, prefix - 1)[:, :prefix]
            sort_order = np.take_along_axis(distances, nearest, 1).argsort()
            pivot_lists.extend(np.take_along_axis(nearest, sort_order, 1))
        return pa.array(pivot_lists, pa.list_(pa.int64())).cast(pa.list_(pa.int32()))

    return vectors.withColumn("nearest", find_nearest_pivots("embedding"))


def _unpack_rows(
    table: pa.Table, dim: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, vectors and pivot lists as NumPy arrays, sorted by id."""
    ids, vectors, nearest = (
        column.combine_chunks()
        for column in table.sort_by("vec_id")
        .select(["vec_id", "embedding", "nearest"])
        .columns
    )
    pivot_lists = nearest.flatten().to_numpy().reshape(len(ids), -1)
    return ids.to_numpy(), _to_matrix(vectors, dim), pivot_lists
