import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, count, expr, lit

from reachline.llm import jobs, recipe
from reachline.llm.ordinal import SparseMatrix, fit_cumulative_logit
from reachline.llm.quality import CompressionClassifier
from reachline.llm.toxicity import SeverityModel
from reachline.llm.training import is_held_out, sample_labelled_documents
from tests.llm.corpus import (
    replace_words,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
EDGE_CASE_LABELS = [
    (None, 1, 1),
    (-1, None, None),
    (-7, 0, 0),
    (-7, 1, 0),
    (10**9, 1, 0),
]


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(20_000, 3))
    weights = [1.5, -1.0, 0.0]
    thresholds = [-1.0, 0.5, 2.0]
    grades = np.searchsorted(thresholds, x @ weights + rng.logistic(size=len(x)))
    fitted = fit_cumulative_logit(
        SparseMatrix(*np.nonzero(x), x.ravel(), 3), grades, ridge=0.1
    )
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.06)


def test_sample_respects_size_limit_and_has_unique_ids(spark):
    docs = documents(spark, [(i, f"a{i}") for i in range(50)] + make_edge_case_rows(10))
    labels = spark.createDataFrame(
        [(i, 1, 0) for i in range(50)] + EDGE_CASE_LABELS, LABELS_SCHEMA
    )
    full_sample = sample_labelled_documents(docs, labels, "quality", 100).collect()
    assert sorted((row.doc_id, row.label) for row in full_sample) == [
        (i, 1) for i in [-7, *range(50)]
    ]
    assert sample_labelled_documents(docs, labels, "quality", 20).count() == 20


def test_sample_deduplicates_per_label_before_applying_limit(spark):
    rng = random.Random(18)
    text = generate_text(rng, 300)
    texts = (
        [generate_text(rng, 30) for _ in range(10)]
        + ["a"] * 50
        + [None, "", " "]
        + [text] * 50
    )
    texts += [replace_words(rng, text, [position]) for position in range(50)]
    last_id = len(texts) - 1
    labels = spark.createDataFrame(
        [(i, 1, int(i == last_id)) for i in range(len(texts))], LABELS_SCHEMA
    )
    sample = sample_labelled_documents(
        documents(spark, enumerate(texts)), labels, "toxic", 14
    ).collect()
    expected = [(i, 0) for i in [*range(11), 60, 63]] + [(last_id, 1)]
    assert sorted((row.doc_id, row.label) for row in sample) == expected


def test_vocabulary_keeps_predictive_term_despite_many_stronger_terms(spark):
    # "grumb" is a synthetic insult, and the jargon is randomly generated.
    rng = random.Random(19)
    jargon = [f"{rng.getrandbits(40):x}" for _ in range(1_200)]
    texts = [" ".join(rng.sample(jargon, len(jargon))) for _ in range(40)]
    texts += [f"{generate_text(rng, 30)} grumb" for _ in range(20)] + [
        generate_text(rng, 30) for _ in range(200)
    ]
    labels = spark.createDataFrame(
        [(i, 1, int(i < 60)) for i in range(len(texts))], LABELS_SCHEMA
    )
    model = SeverityModel.fit(documents(spark, enumerate(texts)), labels)
    unseen_docs = documents(
        spark, [(0, generate_text(rng, 30)), (1, f"{generate_text(rng, 30)} grumb")]
    )
    assert sort_rows(model.score(unseen_docs).select("doc_id", "grade").collect()) == [
        (0, 0),
        (1, 1),
    ]
    assert len(model.vocabulary.terms) > len(jargon)


def test_predicts_severity_grades_for_unseen_texts(spark):
    # Each grade has its own synthetic marker stem, which appears with many different suffixes.
    rng = random.Random(12)
    stems = {0: "", 1: "grumb", 2: "snarl", 5: "vexor"}
    grades = rng.choices(list(stems), k=800)
    markers = [
        "".join(f" {stems[g].upper()}{generate_text(rng, 1)}!" for _ in range(3))
        for g in grades
    ]
    rows = [(i, generate_text(rng, 60) + marker) for i, marker in enumerate(markers)]
    docs = documents(spark, rows + make_edge_case_rows(), clashing=True)
    labels = [
        (i, None, grade) for i, grade in enumerate(grades[:500])
    ] + EDGE_CASE_LABELS
    model = SeverityModel.fit(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    scored = model.score(docs).collect()
    assert model.grades == [0, 1, 2, 5] and model.thresholds == sorted(model.thresholds)
    assert len(scored) == len(rows + make_edge_case_rows())
    for row in scored:
        assert row.grade == dict(enumerate(grades)).get(row.doc_id, 0)
        assert sum(row.grade_probabilities) == pytest.approx(1)
        assert row.expected_severity == pytest.approx(
            np.dot(row.grade_probabilities, model.grades)
        )
        assert row.expected_severity == pytest.approx(row.grade, abs=0.2)


def test_splits_binary_labels_by_toxic_term_density(spark):
    # "grumb" is a synthetic insult.
    rng = random.Random(17)
    insult_counts = [0] * 6 + [1] * 3 + [9] * 3
    docs = documents(
        spark,
        [
            (i, generate_text(rng, 3) + " grumb" * n)
            for i, n in enumerate(insult_counts)
        ],
    )
    labels = spark.createDataFrame(
        [(i, None, min(n, 1)) for i, n in enumerate(insult_counts)], LABELS_SCHEMA
    )
    scored = (
        SeverityModel.fit(docs, labels, split_binary=True).score(docs).orderBy("doc_id")
    )
    assert [row.grade for row in scored.collect()] == [0] * 6 + [1] * 3 + [2] * 3


def test_toxicity_on_held_out_documents(spark, large_dir):
    labels = spark.read.parquet(f"{large_dir}/labels.parquet").where(
        "crc32(string(doc_id)) % 4 = 2"
    )
    scored = jobs.toxicity_scores(spark, large_dir).withColumnRenamed(
        "toxic", "flagged"
    )
    flag_rates = dict(
        scored.join(labels, "doc_id")
        .groupBy("toxic")
        .agg(expr("avg(int(flagged))"))
        .collect()
    )
    assert flag_rates[0] < 0.005 and flag_rates[1] > 0.9


def test_toxicity_model_is_robust_to_duplicates_of_long_toxic_text(spark, large_dir):
    docs = recipe.read_texts(spark, large_dir).select("doc_id", "text")
    labels = recipe.read_training_labels(spark, large_dir).select("doc_id", "toxic")
    toxic_docs = docs.join(labels.where("toxic = 1"), "doc_id")
    text = (
        toxic_docs.where("size(split(text, ' ')) > 1300").orderBy("doc_id").first().text
    )
    # The exact and near duplicates are generated for this test.
    rng = random.Random(20)
    texts = [text] * 150 + [
        replace_words(rng, text, rng.sample(range(1300), 5)) for _ in range(150)
    ]
    duplicates = documents(spark, enumerate(texts, 10**9)).select("doc_id", "text")
    model = SeverityModel.fit(
        docs.union(duplicates),
        labels.union(duplicates.select("doc_id", lit(1))),
        split_binary=True,
    )
    held_out = recipe.read_table(spark, large_dir, "labels").where(
        is_held_out(col("doc_id"))
    )
    scores_by_label = model.score(docs).join(held_out, "doc_id").groupBy("toxic")
    counts = scores_by_label.agg(expr("count_if(grade > 0)"), count("*")).orderBy(
        "toxic"
    )
    (_, false_positives, n_clean), (_, true_positives, n_toxic) = counts.collect()
    assert true_positives / n_toxic > 0.9 and false_positives / n_clean < 0.005


def test_predicts_held_out_quality_without_label_leakage(spark, medium_dir, tmp_path):
    scores = jobs.quality_scores(spark, medium_dir).collect()
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    ground_truth = dict(labels.select("doc_id", "quality").collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scores
    )
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        predictions = [
            row.predicted
            for row in scores
            if row.held_out and ground_truth.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0

    flipped_quality = expr("if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    labels.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    rerun_scores = {
        row.doc_id: row.score
        for row in jobs.quality_scores(spark, str(tmp_path)).collect()
    }
    assert rerun_scores == pytest.approx({row.doc_id: row.score for row in scores})


def test_quality_classifier_scores_full_text_and_edge_case_rows(spark):
    rng = random.Random(13)

    def generate_corrupted_text(n_words):
        """Generate deliberately corrupted synthetic text."""
        return generate_text(rng, n_words).replace(" ", "$$$ ")

    rows = [
        (i, generate_corrupted_text(150) if i % 4 == 0 else generate_text(rng, 150))
        for i in range(200)
    ]
    rows += [
        (1000, f"{generate_text(rng, 1_000)} {generate_corrupted_text(20_000)}"),
        *make_edge_case_rows(),
    ]
    labels = spark.createDataFrame(
        [(i, int(i % 4 > 0), 0) for i in range(200)] + EDGE_CASE_LABELS, LABELS_SCHEMA
    )
    docs = documents(spark, rows, clashing=True)
    scores = docs.select(
        "doc_id", CompressionClassifier.fit(docs, labels).score("text")
    ).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    scores = dict(scores)
    assert scores[1000] < 0.1 and scores[-8] > 0.9 and scores[-1] == scores[-2] > 0.9


@pytest.mark.parametrize("given, quality, grade", [([], 1.0, 0), ([(1, 0, 3)], 0.0, 3)])
def test_scores_are_constant_with_fewer_than_two_classes(spark, given, quality, grade):
    docs = documents(spark, [(1, "a b"), (2, None)])
    labels = spark.createDataFrame(given, LABELS_SCHEMA)
    scored = SeverityModel.fit(docs, labels).score(docs)
    combined_scores = scored.select(
        CompressionClassifier.fit(docs, labels).score("text"), "expected_severity"
    )
    assert sort_rows(combined_scores.collect()) == [(quality, grade)] * 2


def test_empty_input_returns_no_scores(spark):
    docs = documents(spark, [])
    labels = spark.createDataFrame(EDGE_CASE_LABELS, LABELS_SCHEMA)
    assert SeverityModel.fit(docs, labels).score(docs).collect() == []
    assert (
        docs.select(CompressionClassifier.fit(docs, labels).score("text")).collect()
        == []
    )
