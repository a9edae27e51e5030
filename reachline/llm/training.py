"""Holdout splitting and sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, when, xxhash64

from reachline.llm.columns import null_to_empty
from reachline.llm.near_duplicates import find_near_duplicate_groups
from reachline.operators.relational import lookup_join
from reachline.session import materialize


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% evaluation holdout. Null IDs are never held out."""
    return coalesce(crc32(doc_id.cast("string").cast("binary")) % 4 == 2, lit(False))


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Deterministically sample up to ``max_rows`` documents as ``doc_id``, ``text`` and ``label``.

    Null labels and labels without an ID are ignored. An ID with multiple labels or texts yields one
    row with the maximum of each. Documents are deduplicated before sampling, so duplicates neither
    count as independent examples nor displace other texts.
    """
    valid_labels_df = (
        labels_df.select("doc_id", col(label_col).cast("int").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    labelled_df = materialize(
        lookup_join(
            docs_df.select("doc_id", null_to_empty("text").alias("text")),
            valid_labels_df,
            ["doc_id"],
            "inner",
        )
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    sampled_ids_df = (
        _get_deduplicated_ids(labelled_df)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return materialize(labelled_df.join(broadcast(sampled_ids_df), "doc_id", "semi"))


def _get_deduplicated_ids(labelled_df: DataFrame) -> DataFrame:
    """Return the minimum ``doc_id`` per label in each group of exact and near duplicates.

    Texts with no words form a single group. Groups with conflicting labels keep one text per label,
    because a few changed words may explain the difference.
    """
    groups_df = find_near_duplicate_groups(labelled_df).select(
        "doc_id", when(col("n_shingles") > 0, col("component_id")).alias("group")
    )
    return (
        groups_df.join(labelled_df.select("doc_id", "label"), "doc_id")
        .groupBy("group", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
    )
