"""Surrogate key generation and ID normalization."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, md5, nullif, translate, trim

from reachline.functions.clock import ColumnOrSql, as_column

# Placeholder for nulls in a surrogate key. Stored keys depend on this value.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: ColumnOrSql) -> Column:
    """Return the MD5 of the dash-joined string values. Timestamps drop trailing fractional zeros."""
    string_cols = [
        coalesce(as_column(col).cast("string"), lit(NULL_KEY_PLACEHOLDER))
        for col in cols
    ]
    return md5(concat_ws("-", *string_cols))


def normalize_id(value: ColumnOrSql) -> Column:
    """Trim spaces from an ID and lowercase its ASCII letters; return null if the result is empty."""
    normalized = translate(trim(value), string.ascii_uppercase, string.ascii_lowercase)
    return nullif(normalized, lit(""))
