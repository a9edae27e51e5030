"""Pipeline that turns raw documents into balanced training shards.

Each stage takes a Spark session, the output of the previous stage and the input data directory.
All stages handle nulls in any column, duplicate rows, extra columns and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from reachline.llm import recipe
from reachline.llm.columns import digest, to_utf8
from reachline.llm.decontamination import decontaminate
from reachline.llm.near_duplicates import drop_near_duplicates
from reachline.llm.quality import CompressionClassifier
from reachline.llm.sharding import assign_shards
from reachline.session import materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. Null and empty texts get a typical score."""
    model = CompressionClassifier.fit(docs, recipe.read_training_labels(spark, sf_dir))
    return docs.where(model.score("text") >= recipe.QUALITY_THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% similarity, keeping each group's lowest ID and all rows with no words."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return decontaminate(docs, recipe.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to bring each source close to its target.

    Copies keep the original ID. Null is treated as one source, and rows with no words are dropped.
    """
    return recipe.build_mix(docs).documents()


def balance_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign ``shard`` and ``slot``. Identical texts share a shard; null text counts as empty."""
    text_bytes = to_utf8("text")
    return assign_shards(
        docs,
        recipe.NUM_SHARDS,
        digest(text_bytes),
        length(text_bytes) + 1,
        col("doc_id"),
    )


STAGES = [
    ("quality", keep_good_text),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", balance_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    docs = recipe.read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
