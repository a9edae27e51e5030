"""Data quality checks. Reports return rows and never raise; validators raise to block publishing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
    zeroifnull,
)

from reachline.operators.relational import union_by_name
from reachline.schemas import AREA_ID, AREA_HOUR_ID, LOADED_AT


class DataQualityError(Exception):
    """Raised when a table was written but not published because it failed a data quality check."""


def check_not_null(model_name: str, rows: DataFrame, column: str) -> DataFrame:
    """Return a one-row report with the number of nulls in a model's ``column``."""
    null_count = count_if(isnull(column))
    return rows.agg(
        lit(model_name).alias("model_name"),
        count("*").alias("checked_rows"),
        null_count.alias("failures"),
        (null_count == 0).alias("passed"),
    )


def build_not_null_report(
    staged_log: DataFrame, timeline: DataFrame, events: DataFrame
) -> DataFrame:
    """Run the warehouse's standard not-null check on the area id of all three models."""
    models = {
        "stg_radius_log": staged_log,
        "default_radius_timeline": timeline,
        "reduction_events": events,
    }
    return union_by_name(
        check_not_null(model_name, df, AREA_ID) for model_name, df in models.items()
    )


def check_unique_key(
    model_name: str, rows: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return a one-row key uniqueness report that distinguishes duplicates from conflicting versions."""
    version_counts = rows.groupBy(
        *[name for name in rows.columns if name != LOADED_AT]
    ).count()
    key_counts = version_counts.groupBy(*key_columns).agg(
        F.sum("count").alias("copies"), count("*").alias("kinds")
    )
    rows_per_key = col("copies")
    has_null_key = expr(" OR ".join(f"`{name}` IS NULL" for name in key_columns))
    report = key_counts.agg(
        lit(model_name).alias("model_name"),
        zeroifnull(F.sum(rows_per_key)).alias("checked_rows"),
        zeroifnull(F.sum(when(has_null_key, rows_per_key))).alias("null_key_rows"),
        count_if(~has_null_key & (rows_per_key > 1)).alias("repeated_keys"),
        zeroifnull(F.sum(when(~has_null_key, rows_per_key - 1))).alias("surplus_rows"),
        count_if(~has_null_key & (col("kinds") > 1)).alias("conflicting_keys"),
    )
    return report.withColumn("passed", expr("null_key_rows = 0 AND repeated_keys = 0"))


def find_duplicate_ids(mart: DataFrame) -> DataFrame:
    """Return the duplicate ids in an hourly mart, with their ``count``."""
    return mart.groupBy(AREA_HOUR_ID).count().where("count > 1")


def require_area(rows: DataFrame) -> None:
    """Raise `DataQualityError` if any row has a null area id."""
    if null_count := rows.where(isnull(AREA_ID)).count():
        raise DataQualityError(f"{AREA_ID} is null in {null_count} rows")


def require_unique_ids(mart: DataFrame) -> None:
    """Raise `DataQualityError` if an hourly mart contains duplicate ids."""
    if duplicate_count := find_duplicate_ids(mart).count():
        raise DataQualityError(
            f"{duplicate_count} values of {AREA_HOUR_ID} occur more than once"
        )
