"""Toxicity grading using ordinal regression on sparse text features.

A text's *terms* are its lowercased words and their four- to eight-byte prefixes, so one weight can
cover all forms of a stem. Terms significantly associated with grades above 0 become features.
A single weight vector maps each text to a latent score, and ordered thresholds map that score to a
grade.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, get, least, lit, log, lower, when

from reachline.llm.batches import arrow_batch_udf, distribute_library
from reachline.llm.columns import to_utf8
from reachline.llm.hashing import (
    Words,
    batch_texts,
    make_normalization_table,
    run_starts,
    mix64,
)
from reachline.llm.ordinal import SparseMatrix, fit_cumulative_logit
from reachline.llm.training import sample_labelled_documents

_NORMALIZATION_TABLE = make_normalization_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
_STEM_BYTES = range(4, 9)
# Minimum log-likelihood ratio statistic for selecting a term as a feature. The threshold is high
# because hundreds of thousands of terms are tested.
_MIN_G_STATISTIC = 18.0
# Smoothing constant added to the word count to avoid extreme term frequencies in short texts.
_PRIOR_WORDS = 100
# A term is considered abusive if at least this fraction of the texts containing it are toxic.
_ABUSIVE_SHARE = 0.9
_PREFILTER_BITS = 20


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the terms selected as features, in ascending order."""

    terms: np.ndarray

    def features(self, texts: Sequence[bytes]) -> SparseMatrix:
        """Return one row per text with the square root of each term's frequency per 100 words."""
        words = Words.of(texts, _NORMALIZATION_TABLE)
        rows, terms = _extract_terms(words)
        candidates = np.flatnonzero(self._sieve[_prefilter_index(terms)])
        columns = np.searchsorted(self.terms[:-1], terms[candidates])
        in_vocabulary = self.terms[columns] == terms[candidates]
        num_features = len(self.terms)
        flat_indices, counts = np.unique(
            (rows[candidates] * num_features + columns)[in_vocabulary],
            return_counts=True,
        )
        rows, columns = np.divmod(flat_indices, num_features)
        frequencies = 100 * counts / (np.diff(words.bounds)[rows] + _PRIOR_WORDS)
        return SparseMatrix(rows, columns, np.sqrt(frequencies), num_features)

    @cached_property
    def _sieve(self) -> np.ndarray:
        """Prefilter that rejects most out-of-vocabulary terms before the slower binary search."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[_prefilter_index(self.terms)] = True
        return prefilter


@dataclass(frozen=True)
class SeverityModel:
    """Cumulative logit model of toxicity severity.

    P(grade > ``grades[k]``) = logistic(features . ``weights`` - ``thresholds[k]``).
    """

    vocabulary: Vocabulary
    weights: np.ndarray
    grades: list[int]
    thresholds: list[float]

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        label_col: str = "toxic",
        max_rows: int = 20_000,
        l2_penalty: float = 0.01,
        split_binary: bool = False,
    ) -> "SeverityModel":
        """Fit the model on at most ``max_rows`` deduplicated, labelled documents.

        Labels are integers on any ordinal scale where 0 means non-toxic. If the sample contains
        only one grade, the model always predicts it; with no labels, it predicts grade 0.

        Binary labels carry no severity information. With ``split_binary``, toxic texts with an
        above-median density of abusive terms are promoted to the next grade.
        """
        distribute_library(docs_df.sparkSession)
        sample_df = sample_labelled_documents(docs_df, labels_df, label_col, max_rows)
        sample_df = sample_df.select(_lower_bytes("text").alias("data"), "label")
        label_counts = dict(sample_df.groupBy("label").count().collect())
        grades = sorted(label_counts) or [0]
        if len(grades) == 1:
            return cls(Vocabulary(np.empty(0, np.uint64)), np.empty(0), grades, [])
        vocabulary = Vocabulary(_select_discriminative_terms(sample_df, label_counts))
        features, labels = _collect_features(sample_df, vocabulary)
        if split_binary and len(grades) == 2:
            labels = labels + _is_severe(features, labels == grades[1])
            grades = np.unique(labels).tolist()
        weights, thresholds = fit_cumulative_logit(
            features, np.searchsorted(grades, labels), l2_penalty
        )
        return cls(vocabulary, weights, grades, thresholds.tolist())

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add three prediction columns, overwriting existing columns with the same names.

        ``grade_probabilities`` has one probability per entry in ``grades``. ``expected_severity``
        is the mean of that distribution and ``grade`` is its median. Null and empty texts score the
        same as texts with no vocabulary terms.
        """
        latent_score = col("expected_severity")
        exceedance_probs = [
            1 / (1 + exp(threshold - latent_score)) for threshold in self.thresholds
        ]
        grade_probs = [
            high - low
            for high, low in zip(
                [lit(1.0), *exceedance_probs], [*exceedance_probs, lit(0.0)]
            )
        ]
        median_index = sum(((p >= 0.5).cast("int") for p in exceedance_probs), lit(0))
        return docs_df.withColumn(
            "expected_severity", self._latent("text")
        ).withColumns(
            {
                "expected_severity": sum(
                    p * grade for p, grade in zip(grade_probs, self.grades)
                ),
                "grade": get(lit(self.grades), median_index),
                "grade_probabilities": F.array(*grade_probs),
            }
        )

    def _latent(self, text_col: str) -> Column:
        @arrow_batch_udf("double")
        def latent_severity(texts: pa.Array) -> pa.Array:
            scores = [np.empty(0)]
            for text_batch in batch_texts(text.as_py() for text in texts):
                rows, columns, values, _ = self.vocabulary.features(text_batch)
                scores.append(
                    np.bincount(rows, values * self.weights[columns], len(text_batch))
                )
            return pa.array(np.concatenate(scores))

        return latent_severity(_lower_bytes(text_col))


def _is_severe(features: SparseMatrix, is_toxic: np.ndarray) -> np.ndarray:
    rows, columns, values, num_features = features
    doc_frequencies = np.bincount(columns, minlength=num_features)
    is_abusive = (
        np.bincount(columns, is_toxic[rows], num_features)
        >= _ABUSIVE_SHARE * doc_frequencies
    )
    abuse_scores = np.bincount(rows, values * is_abusive[columns], len(is_toxic))
    return is_toxic & (abuse_scores > np.median(abuse_scores[is_toxic]))


def _lower_bytes(text_col: str) -> Column:
    return to_utf8(lower(text_col))


def _prefilter_index(terms: np.ndarray) -> np.ndarray:
    return terms.view(np.int64) & ((1 << _PREFILTER_BITS) - 1)


def _extract_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and term hash of every term occurrence."""
    text_indices = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    stems = [words.beginnings(size) for size in _STEM_BYTES]
    return (
        np.concatenate(
            [text_indices, *(text_indices[word_indices] for word_indices, _ in stems)]
        ),
        np.concatenate([words.hashes(), *(mix64(stem) for _, stem in stems)]),
    )


def _select_discriminative_terms(
    sample_df: DataFrame, label_counts: dict[int, int]
) -> np.ndarray:
    """Select terms significantly more common above the lowest grade, using Dunning's G-test."""
    min_grade = min(label_counts)
    num_docs = sum(label_counts.values())
    num_positive = num_docs - label_counts[min_grade]

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_positive in (False, True):
                texts = batch["data"].filter(
                    (batch["label"].to_numpy() > min_grade) == is_positive
                )
                term_arrays = [
                    _distinct_terms_per_text(text_batch)
                    for text_batch in batch_texts(texts.to_pylist())
                ]
                if term_arrays:
                    terms, counts = np.unique(
                        np.concatenate(term_arrays), return_counts=True
                    )
                    columns = [terms.view(np.int64), counts, counts * is_positive]
                    yield pa.record_batch(columns, ["term", "texts", "raised"])

    def log_likelihood(successes: Column, trials: Column) -> Column:
        parts = (
            when(n > 0, n * log(n / trials)).otherwise(0)
            for n in (successes, trials - successes)
        )
        return sum(parts)

    successes = col("raised")
    trials = col("texts")
    alt_loglik = log_likelihood(successes, trials) + log_likelihood(
        num_positive - successes, num_docs - trials
    )
    null_loglik = log_likelihood(lit(num_positive), lit(num_docs))
    # Tiny samples cannot reach the usual threshold, so cap it at half the maximum G statistic.
    is_significant = col("evidence") >= least(lit(_MIN_G_STATISTIC), -null_loglik)
    selected_df = (
        sample_df.mapInArrow(count_documents, "term long, texts long, raised long")
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("raised").alias("raised"))
        .withColumn("evidence", 2 * (alt_loglik - null_loglik))
        .where((successes * num_docs > trials * num_positive) & is_significant)
        .select("term")
    )
    return np.sort(selected_df.toArrow()["term"].to_numpy().view(np.uint64))


def _distinct_terms_per_text(texts: Sequence[bytes]) -> np.ndarray:
    """Return a flat array of term hashes, deduplicated within each text."""
    rows, terms = _extract_terms(Words.of(texts, _NORMALIZATION_TABLE))
    dedup_keys = terms + rows.astype(np.uint64)
    order = np.argsort(dedup_keys)
    return terms[order[run_starts(dedup_keys[order])]]


def _collect_features(
    sample_df: DataFrame, vocabulary: Vocabulary
) -> tuple[SparseMatrix, np.ndarray]:
    """Collect sparse features (one per vocabulary term in each text) and labels to the driver."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"]
            for text_batch in batch_texts(batch["data"].to_pylist()):
                rows, columns, values, _ = vocabulary.features(text_batch)
                offsets = np.searchsorted(rows, np.arange(len(text_batch) + 1))
                list_arrays = [
                    pa.ListArray.from_arrays(offsets, flat)
                    for flat in (columns, values)
                ]
                yield pa.record_batch(
                    [*list_arrays, labels[: len(text_batch)]],
                    ["terms", "values", "label"],
                )
                labels = labels[len(text_batch) :]

    schema = "terms array<long>, values array<double>, label int"
    table = sample_df.mapInArrow(featurize, schema).toArrow()
    terms, values, labels = (column.combine_chunks() for column in table.columns)
    coo_arrays = terms.value_parent_indices(), terms.flatten(), values.flatten()
    matrix = SparseMatrix(
        *(array.to_numpy() for array in coo_arrays), len(vocabulary.terms)
    )
    return matrix, labels.to_numpy()
