"""Structured Streaming jobs over the raw tables.

Each job processes new input files and returns its output table. Rerun it with the same ``out_dir``
to resume from the checkpoint, or pass ``trigger_interval`` (e.g. '1 minute') to keep it running.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reachline.functions.money import cents_to_euros
from reachline.plans.hours import Calendar
from reachline.schemas import (
    AREA_ID,
    LOADED_AT,
    PERIOD_START,
    PURCHASE_SCHEMA,
    PURCHASE_ID,
    TIME_RECEIVED,
)
from reachline.session import new_scratch_path
from reachline.sources.csv_lines import stream_lines
from reachline.sources.raw import RawTables
from reachline.streaming.ingest import CsvIngest, LateArrivalRouter
from reachline.streaming.live import LiveTables
from reachline.streaming.runner import run_stream, run_streams


def _folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{out_dir or new_scratch_path(spark)}/streams/{name}"


def _run_live_updates(
    live_tables: LiveTables,
    data_dir: str,
    source_tables: list[str],
    update: Callable,
    trigger_interval: str | None,
) -> None:
    raw_tables = RawTables(live_tables.spark, data_dir)
    run_streams(
        [raw_tables.stream(table) for table in source_tables],
        update,
        live_tables.folder,
        trigger_interval,
    )


def stream_radius_log_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Upsert a stream of events into the radius log, handling duplicates and corrections."""
    live_tables = LiveTables(spark, _folder(spark, out_dir, "radius_log"))
    _run_live_updates(
        live_tables,
        data_dir,
        ["radius_log"],
        live_tables.update_radius_log,
        trigger_interval,
    )
    return live_tables.radius_log.read()


def stream_purchase_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Upsert a stream of purchase versions into the purchases table."""
    live_tables = LiveTables(spark, _folder(spark, out_dir, "purchases"))
    _run_live_updates(
        live_tables,
        data_dir,
        ["purchases"],
        live_tables.update_purchases,
        trigger_interval,
    )
    return live_tables.purchases.read()


def stream_hourly_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Incrementally aggregate sales by area and hour, retracting superseded purchase versions."""
    live_tables = LiveTables(spark, _folder(spark, out_dir, "hourly_sales"))
    _run_live_updates(
        live_tables, data_dir, ["purchases"], live_tables.update_sales, trigger_interval
    )
    revenue = cents_to_euros("cents").alias("revenue")
    return live_tables.sales.read().select(
        AREA_ID, PERIOD_START, revenue, "purchase_count"
    )


def stream_default_radius(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain the default radius timeline, revising it when late events split or merge runs."""
    live_tables = LiveTables(spark, _folder(spark, out_dir, "default_radius"))
    _run_live_updates(
        live_tables,
        data_dir,
        ["radius_log"],
        live_tables.update_timeline,
        trigger_interval,
    )
    return live_tables.timeline.read()


def stream_reduction_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger_interval: str | None = None,
    alert_minutes: int = 120,
) -> DataFrame:
    """Alert on prolonged reductions below the default radius, retracting invalidated alerts."""
    live_tables = LiveTables(spark, _folder(spark, out_dir, "reduction_alerts"))
    update = partial(live_tables.update_alerts, alert_minutes=alert_minutes)
    _run_live_updates(live_tables, data_dir, ["radius_log"], update, trigger_interval)
    return live_tables.alerts.read()


def stream_out_of_radius_purchases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Join purchases to radius events to detect orders accepted outside the active radius."""
    live_tables = LiveTables(spark, _folder(spark, out_dir, "out_of_radius"))
    _run_live_updates(
        live_tables,
        data_dir,
        ["radius_log", "purchases"],
        live_tables.update_findings,
        trigger_interval,
    )
    return live_tables.findings.read()


def stream_hourly_impact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Incrementally refresh the corrected hourly mart from the radius and purchase streams."""
    live_tables = LiveTables(spark, _folder(spark, out_dir, "hourly_impact"))
    calendar = Calendar.of(RawTables(spark, data_dir).hourly_periods)
    update = partial(live_tables.update_mart, calendar=calendar)
    _run_live_updates(
        live_tables, data_dir, ["radius_log", "purchases"], update, trigger_interval
    )
    return live_tables.mart.read()


def stream_late_purchase_routing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Route late-arriving purchases outside the one-day lookback window to a side table."""
    stream_dir = _folder(spark, out_dir, "late_purchases")
    router = LateArrivalRouter(spark, stream_dir)
    run_stream(
        RawTables(spark, data_dir).stream("purchases"),
        router,
        stream_dir,
        trigger_interval,
    )
    return router.late.read().select(
        PURCHASE_ID, AREA_ID, TIME_RECEIVED, LOADED_AT, "cutoff"
    )


def stream_purchase_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Ingest purchase CSV files as they arrive, loading valid lines and quarantining invalid ones.

    For this job, ``data_dir`` is the CSV landing directory.
    """
    stream_dir = _folder(spark, out_dir, "purchase_csv")
    ingest = CsvIngest(spark, stream_dir, PURCHASE_SCHEMA)
    run_stream(stream_lines(spark, data_dir), ingest, stream_dir, trigger_interval)
    return ingest.records.read()
