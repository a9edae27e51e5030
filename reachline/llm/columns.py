"""Column expressions shared by the corpus operators. Null text is treated as an empty string."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract_all,
    sha2,
    struct,
    substring,
    unhex,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def to_utf8(text: Column | str) -> Column:
    return null_to_empty(text).cast("binary")


def words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def digest(value: Column) -> Column:
    """Return SHA-256 truncated to 128 bits: cheap to shuffle, with negligible collision risk."""
    return substring(unhex(sha2(value, 256)), 1, 16)


def document_key() -> Column:
    """Build a non-null key that matches only for rows with the same ``doc_id`` and ``text``."""
    return digest(
        concat(
            null_to_empty(col("doc_id").cast("string")),
            lit("\0"),
            null_to_empty("text"),
        )
    )


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")
