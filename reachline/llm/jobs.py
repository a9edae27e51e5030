"""Jobs that run each corpus operator over its full table and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    size,
    sort_array,
)

from reachline.llm import recipe
from reachline.llm.columns import digest, to_utf8
from reachline.llm.decontamination import compute_contamination
from reachline.llm.licenses import scan_licenses, load_standard_rules
from reachline.llm.minmax import MinMaxHasher
from reachline.llm.near_duplicates import find_near_duplicate_groups
from reachline.llm.neighbours import PermutationIndex
from reachline.llm.quality import CompressionClassifier
from reachline.llm.recipe import read_table, read_texts, read_training_labels
from reachline.llm.repeats import remove_repeats
from reachline.llm.sharding import assign_shards
from reachline.llm.toxicity import SeverityModel
from reachline.llm.training import is_held_out
from reachline.session import materialize

# Phrases that are always reported, even when nested inside a more specific detection.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the detected licenses and base phrase positions for each document.

    ``labels`` covers base phrase matches and all unsuppressed detections; ``score`` is the highest
    confidence among them, or 0 if there are none.
    """
    rules = load_standard_rules()
    base_rule_ids = [i for i, rule in enumerate(rules) if rule.pattern in BASE_PHRASES]
    docs = read_texts(spark, data_dir).select("doc_id", "text")
    base = F.filter("detections", lambda match: match.rule.isin(base_rule_ids))
    reported = F.filter(
        "detections", lambda match: match.rule.isin(base_rule_ids) | ~match.suppressed
    )
    scanned = scan_licenses(docs, rules).withColumns({"base": base, "shown": reported})

    def format_labels(column_name: str) -> Column:
        return array_join(sort_array(array_distinct(f"{column_name}.label")), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").cast("long").alias("first_word"),
        array_max("base.first_word").cast("long").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("shown").alias("labels"),
        coalesce(array_max("shown.confidence"), lit(0.0)).alias("score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity, from 0 (clean) through 1 (toxic) to 2 (severe).

    A document is ``toxic`` if the probability of a grade above 0 is at least 0.5.
    """
    docs = read_texts(spark, data_dir).select("doc_id", "text")
    model = SeverityModel.fit(
        docs, read_training_labels(spark, data_dir), split_binary=True
    )
    return model.score(docs).selectExpr(
        "doc_id", "expected_severity", "grade", "grade > 0 AS toxic"
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, num_shards: int = recipe.NUM_SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts and balancing bytes."""
    text_bytes = to_utf8("text")
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        digest(text_bytes).alias("digest"),
    )
    sharded = assign_shards(
        materialize(doc_stats), num_shards, col("digest"), col("size"), col("doc_id")
    )
    shard_columns = "'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    return sharded.selectExpr("doc_id", "size", "text_crc32", *shard_columns)


def near_duplicates(spark: SparkSession, data_dir: str, percent: int = 85) -> DataFrame:
    """Group near-duplicates at a ``percent`` similarity threshold and flag the ones to keep."""
    return find_near_duplicate_groups(
        read_texts(spark, data_dir), MinMaxHasher(percent)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of high quality, without training on held-out labels."""
    docs = read_texts(spark, data_dir)
    model = CompressionClassifier.fit(docs, read_training_labels(spark, data_dir))
    held_out = is_held_out(col("doc_id")).alias("held_out")
    scored = docs.select("doc_id", held_out, model.score("text").alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= recipe.QUALITY_THRESHOLD).cast("int")
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, stride: int = 20
) -> DataFrame:
    """Find the top ``k`` inner products for each embedding whose ID is divisible by ``stride``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.where(col("vec_id") % stride == 0), k
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_length: int = 50
) -> DataFrame:
    """Report how much of each document duplicates an earlier one, plus a digest of the rest."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_length
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, with its source's size and target."""
    return recipe.build_mix(read_texts(spark, data_dir)).ledger()


def chat_digests(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Format each conversation and summarize the output as counts and digests.

    Token counts use ``rank_file``, by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``.
    """
    return recipe.digest_chats(read_texts(spark, data_dir, "conversations"), rank_file)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a word 13-gram with a benchmark item, allowing two substitutions.

    Shorter items are compared in full. Items under four words are skipped with a warning.
    """
    return compute_contamination(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
