"""Jobs that load, publish and export the raw data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit

from reachline.operators.ranking import number_rows
from reachline.operators.relational import union_by_name
from reachline.schemas import (
    AREA_ID,
    EVENT_TIME,
    RADIUS,
    RADIUS_EVENT_SCHEMA,
    RECORD_SCHEMAS,
)
from reachline.session import new_scratch_path
from reachline.sources import staging
from reachline.sources.csv_lines import parse_lines, read_lines
from reachline.sources.csv_load import CsvLoader
from reachline.sources.raw import RawTables
from reachline.sources.store import get_output_table


def _load_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    csv_dir: str | None,
    table_name: str,
) -> DataFrame:
    raw_tables = RawTables(spark, data_dir)
    lines_df = (
        raw_tables.read(f"{table_name}_csv")
        if csv_dir is None
        else read_lines(spark, csv_dir)
    )
    path = f"{out_dir or new_scratch_path(spark)}/raw_{table_name}"
    return CsvLoader(spark, path, RECORD_SCHEMAS[table_name]).load(lines_df)


def load_radius_log_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load the radius log's CSV exports into a typed table, atomically per file.

    Reads lines from the table ``radius_log_csv``, or from the files in ``csv_dir`` if given.
    """
    return _load_csv(spark, data_dir, out_dir, csv_dir, "radius_log")


def load_purchases_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load the purchase CSV exports into a typed table, atomically per file.

    Reads lines from the table ``purchases_csv``, or from the files in ``csv_dir`` if given.
    """
    return _load_csv(spark, data_dir, out_dir, csv_dir, "purchases")


def load_hours_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load the calendar's CSV exports into a typed table, atomically per file.

    Reads lines from the table ``hourly_periods_csv``, or from the files in ``csv_dir`` if given.
    """
    return _load_csv(spark, data_dir, out_dir, csv_dir, "hourly_periods")


def csv_load_errors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """List every invalid CSV line with its rejection reason, so that the exports can be fixed.

    The stored error table also includes the raw line. With ``csv_dir``, lines are read from the
    files in each table's subfolder, and ``line_id`` is the line number.
    """
    raw_tables = RawTables(spark, data_dir, csv_dir)
    errors_df = union_by_name(
        parse_lines(raw_tables.exports(table_name, numbered=True), schema)
        .where("reason IS NOT NULL")
        .withColumn("source_table", lit(f"{table_name}_csv"))
        .select(
            "source_table",
            "line_id",
            "file_name",
            "reason",
            "field_position",
            "raw_line",
        )
        for table_name, schema in RECORD_SCHEMAS.items()
    )
    return (
        get_output_table(spark, out_dir, "csv_load_errors")
        .replace(errors_df)
        .read()
        .drop("raw_line")
    )


def publish_staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three raw tables as SQL views and return their row and null counts."""
    raw_tables = RawTables(spark, data_dir)
    views = [
        staging.publish_view(
            spark, table_name, staging.parquet_relation(raw_tables.path(table_name))
        )
        for table_name in RECORD_SCHEMAS
    ]
    return staging.profile_views(spark, views)


def ordered_log_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the raw radius log for auditing, with rows numbered by area, time and radius.

    Reading the output files in name order preserves this sort order.
    """
    log_df = RawTables(spark, data_dir).radius_log.select(*RADIUS_EVENT_SCHEMA.names)
    order_by = [asc_nulls_last(name) for name in (AREA_ID, EVENT_TIME, RADIUS)]
    numbered_df = number_rows(log_df, order_by, "row_position")
    return (
        get_output_table(spark, out_dir, "ordered_log_export")
        .replace(numbered_df)
        .read()
    )
