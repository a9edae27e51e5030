"""Corpus table readers and production parameters shared by the jobs and the pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reachline.llm.chat import (
    TokenCounter,
    format_conversations,
    summarize_formatted_conversations,
    text_to_parts,
)
from reachline.llm.mixing import Mix
from reachline.llm.training import is_held_out

QUALITY_THRESHOLD = 0.7
NUM_SHARDS = 16

_SMALL_TABLE_ROWS = 100_000


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table for heavy per-row work. Repartition a single small file, as Spark cannot split it."""
    df = read_table(spark, data_dir, table_name)
    if len(df.inputFiles()) == 1 and df.count() <= _SMALL_TABLE_ROWS:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding held-out documents."""
    return read_table(spark, data_dir, "labels").where(~is_held_out(col("doc_id")))


def build_mix(docs: DataFrame) -> Mix:
    """Build a mix 1.5 times the corpus size, weighted 5:2:1, with at most two epochs per source."""
    return Mix.draw(docs, weights=(5, 2, 1), total_share=1.5, max_epochs=2)


def digest_chats(turns: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Format plain ``text`` turns and pass the result to `summarize_formatted_conversations`."""
    counter = TokenCounter(
        rank_file or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    )
    turn_parts = turns.select(
        "conv_id", "turn", "role", text_to_parts("text").alias("parts")
    )
    # The digests need each conversation in one task anyway, so sections would only add a shuffle.
    return summarize_formatted_conversations(
        format_conversations(turn_parts, counter, section_turns=None)
    )
