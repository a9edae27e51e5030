"""Exact substring deduplication: use suffix arrays to remove passages seen in earlier documents.

A corpus-wide suffix array does not fit on one machine, so suffixes are partitioned into small
groups by anchor (see `reachline.llm.anchors`), which co-locates those with a common prefix:

1. Shuffle the texts once into partitions of a few megabytes (*parcels*), which later steps reuse.
   Exact duplicates are co-located and treated as one text. If they would overload a parcel, only
   one representative is shuffled.
2. Emit each parcel's anchors, and route those that occur in multiple texts to a group.
3. Shuffle the passages for these anchors to their groups and build a suffix array per group.
   Adjacent suffixes that match over the full length duplicate the one with the smallest ``doc_id``.
4. For anchors split across several groups, compare the first occurrences from each group.
5. Shuffle the duplicate spans back to their parcels and remove them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from reachline.llm.anchors import (
    ROUTE_DTYPE,
    OCCURRENCE_DTYPE,
    Runs,
    route_shared_anchors,
)
from reachline.llm.batches import map_groups, distribute_library
from reachline.llm.columns import digest, to_utf8
from reachline.llm.hashing import distinct, concat_ranges, run_starts
from reachline.llm.suffix_array import build_suffix_array
from reachline.operators.relational import lookup_join, union_by_name
from reachline.session import materialize, get_shuffle_partitions

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": _SPANS_TYPE,
        "kept": pa.binary(),
    }
)
# Groups smaller than this share a suffix array.
_MIN_SORT_BYTES = 2048
_MIN_TASK_BYTES = 256 << 10
# Per-row overhead in a parcel, excluding the text itself.
_ROW_BYTES = 64


def remove_repeats(
    docs: DataFrame,
    length: int = 50,
    parcel_bytes: int = 4 << 20,
    group_bytes: int = 512 << 10,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs under a smaller ``doc_id``.

    For each row, return its ``doc_id``, ``n_bytes`` in UTF-8, the maximal byte ranges ``removed``
    and the bytes ``kept``, which may end mid-character. Substrings are matched on the original
    input. Null text is treated as empty. Rows with the same id are not deduplicated against each
    other, and rows with a null id are excluded from matching and left intact. ``parcel_bytes`` and
    ``group_bytes`` only affect task size.
    """
    if length < 8:
        raise ValueError("the length must be at least 8 bytes")
    texts = docs.select(col("doc_id").cast("long"), to_utf8("text").alias("data"))
    texts = texts.withColumn("digest", digest(col("data")))
    duplicate_counts = materialize(_count_exact_duplicates(texts))
    is_hot_key = f"(rows - 1) * (n_bytes + {_ROW_BYTES}) > {parcel_bytes // 4}"
    shuffle_bytes = f"if({is_hot_key}, 1, rows) * (n_bytes + {_ROW_BYTES})"
    total_bytes = duplicate_counts.selectExpr(f"nvl(sum({shuffle_bytes}), 0)").first()[
        0
    ]
    hot_keys = duplicate_counts.where(is_hot_key).select("digest", "first.*")
    texts = lookup_join(texts, hot_keys, ["digest"])
    unskewed = texts.where("first_id IS NULL AND doc_id IS NOT NULL").fillna(
        {"repeats": 1}
    )
    # Materialize first, because Spark would not reuse a shuffle with this step upstream of it.
    representatives = materialize(
        texts.where("doc_id = first_id").dropDuplicates(["digest"])
    )

    num_tasks = min(
        total_bytes // _MIN_TASK_BYTES + 1, get_shuffle_partitions(docs.sparkSession)
    )
    search = _RepeatSearch(
        length,
        max(math.ceil(total_bytes / parcel_bytes), num_tasks),
        group_bytes,
        num_tasks,
    )
    is_removed = f"doc_id > first_id AND length(data) >= {length}"
    bypassed = texts.where("doc_id IS NULL OR doc_id > first_id").selectExpr(
        "doc_id",
        "bigint(length(data)) AS n_bytes",
        f"if({is_removed}, array((0L AS start, bigint(length(data)) AS end)), array()) AS removed",
        f"if({is_removed}, X'', data) AS kept",
    )
    return union_by_name(
        [search.run(union_by_name([unskewed, representatives])), bypassed]
    )


def _count_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Count the ``rows`` per distinct text, along with its smallest id and that id's row count."""
    first = struct(col("doc_id").alias("first_id"), col("count").alias("repeats"))
    return (
        texts.where("doc_id IS NOT NULL")
        .groupBy("digest", "doc_id", F.length("data").alias("n_bytes"))
        .count()
        .groupBy("digest", "n_bytes")
        .agg(F.min(first).alias("first"), F.sum("count").alias("rows"))
    )


@dataclass(frozen=True)
class _RepeatSearch:
    """The five-step deduplication pipeline. Texts are keyed by parcel and index in digest order."""

    length: int
    parcels: int
    group_bytes: int
    tasks: int

    def run(self, df: DataFrame) -> DataFrame:
        distribute_library(df.sparkSession)
        parcel = pmod(xxhash64("digest"), lit(self.parcels)).alias("parcel")
        parcels = self._by(
            df.select(parcel, "digest", "doc_id", "repeats", "data"), "parcel"
        )
        message_schema = "bucket long, parcel long, records binary"
        occurrences = parcels.applyInArrow(
            lambda texts: self._sight(texts), message_schema
        )
        routes = self._by(occurrences, "bucket").applyInArrow(
            lambda messages: self._route(messages), message_schema
        )
        location_fields = "parcel long, text long, doc_id long, start long"
        passages = parcels.cogroup(self._by(routes, "parcel")).applyInArrow(
            lambda texts, routes: self._passages(texts, routes),
            f"group long, {location_fields}, passage binary",
        )
        span_schema = f"{location_fields}, end long, undecided binary"
        spans = self._settle(
            map_groups(passages, "group", self._match, span_schema, self.tasks)
        )
        return parcels.cogroup(self._by(spans, "parcel")).applyInArrow(
            lambda texts, spans: _remove_spans(texts, spans, self.length),
            from_arrow_type(_RESULT_TYPE),
        )

    def _by(self, df: DataFrame, key: str) -> GroupedData:
        return df.repartition(self.tasks, key).groupBy(key)

    def _runs(self, texts: pa.Table) -> Runs:
        return Runs.of(texts["data"].to_pylist(), self.length, buckets=self.parcels)

    def _sight(self, texts: pa.Table) -> pa.Table:
        buckets, records = _serialize_records(
            *self._runs(_deduplicate_texts(texts)).sightings()
        )
        source_parcel = pa.repeat(texts["parcel"][0], len(buckets))
        return pa.table(
            {"bucket": buckets, "parcel": source_parcel, "records": records}
        )

    def _route(self, messages: pa.Table) -> pa.Table:
        bucket = messages["bucket"][0]
        occurrences = _deserialize_records(messages, "parcel", OCCURRENCE_DTYPE)
        parcels, records = _serialize_records(
            *route_shared_anchors(bucket.as_py(), *occurrences, self.group_bytes)
        )
        source_bucket = pa.repeat(bucket, len(parcels))
        return pa.table(
            {"bucket": source_bucket, "parcel": parcels, "records": records}
        )

    def _passages(self, texts: pa.Table, messages: pa.Table) -> pa.Table:
        texts = _deduplicate_texts(texts) if len(messages) else texts[:0]
        buckets, routes = _deserialize_records(messages, "bucket", ROUTE_DTYPE)
        runs = self._runs(texts)
        group, text_idx, start, end = runs.passages(
            buckets << 32 | routes["mark"], routes["group"]
        )
        passages = [runs.data[i:j] for i, j in zip(start.tolist(), end.tolist())]
        return pa.table(
            {
                "group": group,
                "parcel": texts["parcel"].take(text_idx),
                "text": text_idx,
                "doc_id": texts["doc_id"].take(text_idx),
                "start": start - runs.text_starts[text_idx],
                "passage": pa.array(passages, pa.binary()),
            }
        )

    def _match(
        self, passages: pa.Table, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield each group's duplicate spans, plus the unresolved bytes of split anchors."""
        row, offset, is_duplicate = _find_repeated_windows(
            passages, bounds, self.length
        )
        span_starts = run_starts(2 * row + is_duplicate)
        sizes = np.diff(span_starts, append=len(row)) + self.length - 1
        emit_mask = is_duplicate[span_starts] | (
            passages["group"].to_numpy()[row[span_starts]] < 0
        )
        span_starts = span_starts[emit_mask]
        sizes = sizes[emit_mask]
        matches = passages.take(row[span_starts])
        offset = offset[span_starts]
        unresolved = [None] * len(matches)
        for i in np.flatnonzero(~is_duplicate[span_starts]):
            unresolved[i] = matches["passage"][i].as_py()[
                offset[i] : offset[i] + sizes[i]
            ]
        start = matches["start"].to_numpy() + offset
        spans = {
            "start": start,
            "end": start + sizes,
            "undecided": pa.array(unresolved, pa.binary()),
        }
        location = {name: matches[name] for name in ("parcel", "text", "doc_id")}
        yield from pa.table(location | spans).to_batches()

    def _settle(self, spans: DataFrame) -> DataFrame:
        """Keep duplicate spans, and unresolved windows also found under a smaller ``doc_id``."""
        shifts = (
            f"explode_outer(sequence(0, length(undecided) - {self.length})) AS shift"
        )
        min_id = "min(doc_id) OVER (PARTITION BY nvl(window, binary(concat(parcel, '/', text))))"
        return (
            spans.selectExpr("*", shifts)
            .withColumn("window", expr(f"substr(undecided, shift + 1, {self.length})"))
            .withColumn("earliest", expr(min_id))
            .where("window IS NULL OR doc_id > earliest")
            .selectExpr(
                "parcel",
                "text",
                "start + nvl(shift, 0) AS start",
                f"nvl(start + shift + {self.length}, end) AS end",
            )
        )


def _deduplicate_texts(texts: pa.Table) -> pa.Table:
    """Keep one row with the smallest id per distinct text in a parcel, sorted by digest."""
    texts = texts.sort_by([("digest", "ascending"), ("doc_id", "ascending")])
    return texts.take(run_starts(texts["digest"].to_numpy()))


def _serialize_records(
    keys: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Pack records into one binary value per key; a row per record is several times larger."""
    starts = run_starts(keys)
    payloads = [part.tobytes() for part in np.split(records, starts)[1:]]
    return keys[starts], pa.array(payloads, pa.binary())


def _deserialize_records(
    messages: pa.Table, source_col: str, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack messages into parallel arrays of source ids and records, sorted by source."""
    messages = messages.sort_by(source_col)
    payloads = messages["records"].to_pylist()
    counts = np.array(
        [len(payload) // dtype.itemsize for payload in payloads], np.int64
    )
    return np.repeat(messages[source_col].to_numpy(), counts), np.frombuffer(
        b"".join(payloads), dtype
    )


def _find_repeated_windows(
    passages: pa.Table, bounds: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return each window's passage row, its offset, and whether it occurs in an earlier text."""
    encoded = passages["passage"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    strings = encoded.dictionary.to_pylist()
    data = b"".join(strings)
    starts = np.cumsum([0, *map(len, strings)])
    doc_ids = passages["doc_id"].to_numpy()
    num_windows = np.diff(starts) - length + 1

    # Sort each distinct passage only once. Codes follow first appearance, so they are in group order.
    group_starts = starts[np.append(0, np.maximum.accumulate(codes) + 1)[bounds]]
    splits = distinct(
        np.append(group_starts[run_starts(group_starts // _MIN_SORT_BYTES)], len(data))
    )
    suffixes = np.concatenate(
        [
            start + build_suffix_array(data[start:end])
            for start, end in zip(splits, splits[1:])
        ]
    )

    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(starts[:-1], num_windows)] = True
    suffixes = suffixes[is_window_start[suffixes]]
    match_starts = run_starts(
        np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))[suffixes]
    )
    min_ids = np.full(len(strings), doc_ids.max())
    np.minimum.at(min_ids, codes, doc_ids)
    min_ids = np.repeat(min_ids, np.diff(starts))
    min_ids[suffixes] = np.repeat(
        np.minimum.reduceat(min_ids[suffixes], match_starts),
        np.diff(match_starts, append=len(suffixes)),
    )
    row = np.repeat(np.arange(len(codes)), num_windows[codes])
    positions = concat_ranges(starts[codes], num_windows[codes])
    return row, positions - starts[codes[row]], min_ids[positions] < doc_ids[row]


def _remove_spans(texts: pa.Table, spans: pa.Table, length: int) -> pa.Table:
    unique_texts = _deduplicate_texts(texts.select(["digest", "doc_id"])).to_pydict()
    merged = [[] for _ in unique_texts["digest"]]
    spans = spans.sort_by("start").select(["text", "start", "end"])
    for text_idx, start, end in zip(
        *(column.to_numpy().tolist() for column in spans.columns)
    ):
        if merged[text_idx] and start <= merged[text_idx][-1][1]:
            start, end = merged[text_idx][-1][0], max(end, merged[text_idx].pop()[1])
        merged[text_idx].append((start, end))
    removals_by_digest = dict(
        zip(unique_texts["digest"], zip(unique_texts["doc_id"], merged))
    )

    results = []
    for row in texts.to_pylist():
        data, (first_id, removed) = row["data"], removals_by_digest[row["digest"]]
        if row["doc_id"] > first_id and len(data) >= length:
            removed = [(0, len(data))]
        kept_spans = zip(
            [0, *(end for _, end in removed)],
            [*(start for start, _ in removed), len(data)],
        )
        kept_bytes = b"".join(data[start:end] for start, end in kept_spans)
        results += [(row["doc_id"], len(data), removed, kept_bytes)] * row["repeats"]
    return pa.Table.from_struct_array(pa.array(results, _RESULT_TYPE))
