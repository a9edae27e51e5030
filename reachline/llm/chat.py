"""Format conversations as training text with a loss mask, attachments and token counts.

Each turn is formatted before the shuffle (see `reachline.llm.chat_template`). Turns are then
concatenated into segments of bounded size, which limits memory use for conversations of any length.
"""

import base64
import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reachline.llm.batches import arrow_batch_udf, distribute_library
from reachline.llm.chat_template import (
    END_OF_TURN,
    TokenRates,
    TurnWriter,
    parse_turns,
    parse_parts,
    unescape,
)
from reachline.llm.columns import null_to_empty

_FORMATTED_SCHEMA = """formatted string, loss_spans array<struct<start: long, end: long>>,
    attachments array<struct<kind: string, uri: string, position: long, n_tokens: long>>,
    n_tokens long"""
_DIGEST_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, n_tokens long, n_attachments long"""

# Pre-tokenization pattern for byte-level BPE.
_BPE_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Chunk the text, at word boundaries if possible, because BPE merging is quadratic in word length.
_CHUNK_PATTERN = re.compile(r".{1,4096}(?:\Z|(?<=\S)(?= ))|.{1,4096}", re.DOTALL)
_ROWS_PER_BATCH = 1000


class TokenCounter:
    """Counts tokens using a ``.tiktoken`` rank file. Executors do not need access to the file."""

    def __init__(self, path: str):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            path, pat_str=_BPE_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def __call__(self, text: str) -> int:
        return sum(
            len(self._encoding.encode_ordinary(chunk))
            for chunk in _CHUNK_PATTERN.findall(text)
        )


def text_to_parts(text: Column | str) -> Column:
    """Wrap plain text in a single-element ``parts`` array."""
    return array(struct(lit("text").alias("type"), null_to_empty(text).alias("text")))


def format_conversations(
    turns: DataFrame,
    count_tokens: Callable[[str], int],
    rates: TokenRates = TokenRates(),
    trained_roles: tuple[str, ...] = ("assistant",),
    segment_chars: int = 1 << 20,
    section_turns: int | None = 1024,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``parts``.

    A part is a struct with a ``type`` and any of ``text``, ``uri``, ``width``, ``height``,
    ``seconds`` and ``pages``. The result has one row per ``conv_id``, ``section`` and ``segment``,
    with the ``formatted`` text, the ``loss_spans`` covering text from ``trained_roles``, the
    ``attachments`` in order, and ``n_tokens`` after placeholder expansion.

    Most conversations produce one row. Longer ones are partitioned into sections of
    ``section_turns`` turn numbers (None for a single section), and a new segment starts at the
    first turn after every ``segment_chars`` characters. Null roles and texts are treated as empty,
    and rows with a null ``conv_id`` form one conversation. Null turn numbers sort last, ties are
    broken by role and text, and duplicate rows are preserved.
    """
    broadcast_counter = turns.sparkSession.sparkContext.broadcast(count_tokens)
    arrow_type = to_arrow_type(DataType.fromDDL(_FORMATTED_SCHEMA))

    @arrow_batch_udf(_FORMATTED_SCHEMA)
    def format_turns(roles: pa.Array, contents: pa.Array) -> pa.Array:
        rows = []
        for role, parts in zip(roles.to_pylist(), contents.to_pylist()):
            turn = TurnWriter(role, broadcast_counter.value, rates).write(
                parse_parts(parts)
            )
            loss_spans = turn.text_spans if role in trained_roles else []
            rows.append((turn.formatted, loss_spans, turn.attachments, turn.n_tokens))
        return pa.array(rows, arrow_type)

    formatted = turns.select(
        "conv_id", "turn", format_turns(null_to_empty("role"), "parts").alias("own")
    )
    if section_turns is None:
        return _concat_turns(formatted, ["conv_id"], segment_chars).withColumn(
            "section", lit(0)
        )
    sections = formatted.withColumn("section", expr(f"turn div {section_turns}"))
    return _concat_turns(sections, ["conv_id", "section"], segment_chars)


def _concat_turns(turns: DataFrame, keys: list[str], segment_chars: int) -> DataFrame:
    length = F.length("own.formatted").cast("long")
    role_and_text = expr(
        f"left(own.formatted, length(own.formatted) - {len(END_OF_TURN)})"
    )
    turn_window = Window.partitionBy(*keys).orderBy(
        asc_nulls_last("turn"), role_and_text
    )
    offset = (
        F.sum(length).over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        - length
    )
    shift_sql = "t.before - turns[0].before"
    span_sql = f"(s.start + {shift_sql} AS start, s.end + {shift_sql} AS end)"
    attachment_sql = (
        f"a -> struct(a.kind, a.uri, a.position + {shift_sql} AS position, a.n_tokens)"
    )
    return (
        turns.repartition(*keys)
        .withColumn("before", offset)
        .groupBy(*keys, expr(f"before div {segment_chars}").alias("segment"))
        .agg(sort_array(collect_list(struct("before", "own.*"))).alias("turns"))
        .selectExpr(
            *keys,
            "segment",
            "array_join(turns.formatted, '') AS formatted",
            f"flatten(transform(turns, t -> transform(t.loss_spans, s -> {span_sql}))) AS loss_spans",
            f"flatten(transform(turns, t -> transform(t.attachments, {attachment_sql}))) AS attachments",
            "aggregate(turns.n_tokens, 0L, (total, more) -> total + more) AS n_tokens",
        )
    )


def summarize_formatted_conversations(segments: DataFrame) -> DataFrame:
    """Compute counts and digests of the parsed turns and loss spans of each conversation.

    These verify that formatting is lossless. SHA-256 cannot be parallelized, so each conversation's
    segments are processed sequentially in a single task.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_DIGEST_SCHEMA))

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            _compute_digests(*group)
            for group in groupby(rows, lambda row: row["conv_id"])
        )
        while output_rows := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, arrow_type))

    distribute_library(segments.sparkSession)
    sort_keys = "conv_id", asc_nulls_last("section"), "segment"
    sorted_segments = segments.repartition("conv_id").sortWithinPartitions(*sort_keys)
    return sorted_segments.mapInArrow(digest_partition, _DIGEST_SCHEMA)


def _compute_digests(conv_id: int | None, segments: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_tokens = n_attachments = 0
    for segment in segments:
        for role, text in parse_turns(segment["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in segment["loss_spans"]:
            text = unescape(segment["formatted"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
        formatted_chars += len(segment["formatted"])
        n_tokens += segment["n_tokens"]
        n_attachments += len(segment["attachments"])
    content_summary = n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest()
    return conv_id, *content_summary, formatted_chars, n_tokens, n_attachments
