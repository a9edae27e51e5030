"""A quality classifier that asks which of two zstandard dictionaries compresses a text better.

One dictionary is trained on good text and one on bad. A text's *gain* is the bytes that the good
one saves over the bad one, per byte of text. A logistic curve, fitted on documents that neither
dictionary has seen, turns the gain into the probability that the text is good.

A long text would soon compress against itself and ignore the dictionary, so every text is
compressed whole but in separate pieces. A short text says little, so its gain is drawn towards the
typical one.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, explode, expr, length, lit, pmod, xxhash64

from reachline.llm.batches import arrow_batch_udf
from reachline.llm.columns import to_utf8
from reachline.llm.ordinal import SparseMatrix, fit_cumulative_logit
from reachline.llm.training import sample_labelled_documents

_CHUNK_BYTES = 1024
# Every text is scored as if it went on with this many bytes of typical text.
_PRIOR_BYTES = 128
# zstandard's manual advises about a hundred times a dictionary's size in samples.
_SAMPLE_RATIO = 100
_COMPRESSION_LEVEL = 3
_RIDGE_PENALTY = 0.05


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries and the curve that calibrates their difference."""

    good: bytes
    bad: bytes
    typical_gain: float
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_rows: int = 10_000,
        dictionary_bytes: int = 64 << 10,
    ) -> "CompressionClassifier":
        """Learn from at most ``max_rows`` labelled documents; a label above 0 means good.

        Half of them give the dictionaries and half the curve. If either half lacks good or bad
        text, every text gets the sample's share of good labels, or 1 without any labels.
        """
        sample = sample_labelled_documents(docs, labels, label, max_rows).select(
            to_utf8("text").alias("data"), (col("label") > 0).alias("is_good")
        )
        # Splitting by content keeps the copies of a text on one side.
        calibrates = pmod(xxhash64("data"), lit(2)) == 0
        good, bad = (
            _train_dictionary(
                sample.where(~calibrates & (col("is_good") == kind)), dictionary_bytes
            )
            for kind in (True, False)
        )
        measures = _bytes_saved(col("data"), good, bad), length("data"), "is_good"
        measured = sample.where(calibrates).select(*measures).toArrow()
        saved, sizes, is_good = (column.to_numpy() for column in measured.columns)
        if not (good and bad and 0 < is_good.sum() < len(is_good)):
            share = sample.selectExpr("nvl(avg(int(is_good)), 1)").first()[0]
            return cls(good, bad, 0.0, 0.0, _log_odds(share))
        typical = float(np.median(saved / np.maximum(sizes, 1)))
        return cls(
            good,
            bad,
            typical,
            *_calibrate(_compression_gain(saved, sizes, typical), is_good),
        )

    def score(self, text: Column | str) -> Column:
        """The probability that a text is good. A null or empty one scores like a typical text."""
        data = to_utf8(text)
        gain = _compression_gain(
            _bytes_saved(data, self.good, self.bad), length(data), self.typical_gain
        )
        return 1 / (1 + exp(-(gain * self.slope + self.intercept)))


def _train_dictionary(texts: DataFrame, size: int) -> bytes:
    """A dictionary of at most ``size`` bytes, from a bounded random choice of the texts' pieces."""
    starts = f"sequence(1, length(data), {_CHUNK_BYTES})"
    cut = f"transform({starts}, start -> substr(data, start, {_CHUNK_BYTES}))"
    chosen = (
        texts.where(length("data") > 0)
        .select(explode(expr(cut)).alias("piece"))
        .orderBy(xxhash64("piece"))
        .limit(_SAMPLE_RATIO * size // _CHUNK_BYTES)
    )
    pieces = chosen.toArrow()["piece"].to_pylist()
    if sum(map(len, pieces)) <= 2 * size:
        # Too little to train on, but zstandard takes plain text as a dictionary too.
        return b"".join(pieces)[:size]
    return zstandard.train_dictionary(
        size, pieces, k=200, d=8, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _bytes_saved(data: Column, good: bytes, bad: bytes) -> Column:
    @arrow_batch_udf("long")
    def bytes_saved(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        as_good, as_bad = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dictionary),
                write_dict_id=False,
            ).compress
            for dictionary in (good, bad)
        )

        def saved(text: bytes) -> int:
            pieces = (
                text[i : i + _CHUNK_BYTES] for i in range(0, len(text), _CHUNK_BYTES)
            )
            return sum(len(as_bad(piece)) - len(as_good(piece)) for piece in pieces)

        for texts in batches:
            yield pa.array([saved(text.as_py()) for text in texts], pa.int64())

    return bytes_saved(data)


def _compression_gain(saved, size, typical: float):
    """Bytes saved per byte, for columns and for arrays alike."""
    return (saved + _PRIOR_BYTES * typical) / (size + float(_PRIOR_BYTES))


def _calibrate(gains: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """The slope and intercept of the log odds of being good."""
    centre = gains.mean()
    spread = gains.std() or 1.0
    rows = np.arange(len(gains))
    standard = SparseMatrix(
        rows, np.zeros_like(rows), (gains - centre) / spread, width=1
    )
    (weight,), (threshold,) = fit_cumulative_logit(
        standard, is_good.astype(int), _RIDGE_PENALTY
    )
    return float(weight / spread), float(-threshold - weight * centre / spread)


def _log_odds(share: float) -> float:
    return (
        math.log(share / (1 - share))
        if 0 < share < 1
        else math.copysign(math.inf, share - 0.5)
    )
