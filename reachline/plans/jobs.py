"""Jobs that build and refresh the warehouse tables.

The incremental jobs take ``catch_up``: past refresh times to replay from the raw tables' load
history before the current refresh, so that a new table matches one refreshed on schedule.
A replay is skipped if it has already been applied or predates a load the table has processed.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from reachline.functions.clock import (
    HOUR,
    TimestampLike,
    boundaries_crossed,
    register_sql_functions,
)
from reachline.operators.history import History
from reachline.operators.relational import union_by_name
from reachline.plans import facts, hours, mart, refresh, timeline, versions
from reachline.plans.runs import build_log_history
from reachline.plans.warehouse import Warehouse
from reachline.quality.checks import (
    find_duplicate_ids,
    require_area,
    require_unique_ids,
)
from reachline.quality.reconcile import restated_days, row_turnover
from reachline.schemas import (
    AREA_ID,
    DEFAULT_RADIUS,
    EVENT_END,
    EVENT_TIME,
    LOADED_AT,
    PERIOD_START,
    PURCHASE_ID,
)
from reachline.session import materialize, new_scratch_path
from reachline.sources.csv_lines import read_lines
from reachline.sources.merge import upsert
from reachline.sources.raw import RawTables, filter_loaded_before
from reachline.sources.store import Table, get_output_table

logger = logging.getLogger(__name__)

CATCH_UP_DATES = ("2024-02-15", "2024-03-15")


def _open_warehouse(spark: SparkSession, out_dir: str | None) -> Warehouse:
    return Warehouse(spark, f"{out_dir or new_scratch_path(spark)}/warehouse")


def _rebuild_from_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    name: str,
    build: Callable[[History], DataFrame],
) -> DataFrame:
    df = build(build_log_history(RawTables(spark, data_dir).radius_log))
    return get_output_table(spark, out_dir, name).replace(df, audit=require_area).read()


def default_radius_timeline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild each area's default radius over time: the last radius held for over 24 hours."""
    name = "default_radius_timeline"
    build = timeline.original_timeline
    return _rebuild_from_log(spark, data_dir, out_dir, name, build)


def default_radius_timeline_corrected(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the default timeline with the last run closed a month after the last event."""
    name = "default_radius_timeline_corrected"
    build = timeline.corrected_timeline
    return _rebuild_from_log(spark, data_dir, out_dir, name, build)


def reduction_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the radius events table with default radius, duration and reduction flag."""
    return _rebuild_from_log(
        spark, data_dir, out_dir, "reduction_events", timeline.original_events
    )


def reduction_events_corrected(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the events table with durations in hours and the last event classified too."""
    name = "reduction_events_corrected"
    build = timeline.corrected_events
    return _rebuild_from_log(spark, data_dir, out_dir, name, build)


def default_timeline_as_of(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = "2024-03-15 12:00:00"
) -> DataFrame:
    """Return the default timeline as it was known at ``as_of``, truncated at that time."""
    return timeline.timeline_as_of(RawTables(spark, data_dir).radius_log, as_of)


def hourly_financial_impact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the hourly mart of sales and reductions per area using the original rules.

    Frontfill can give an area two default radii in one hour. The resulting duplicate ids are
    written to a separate table.
    """
    df = mart.build_mart_from_raw(RawTables(spark, data_dir))
    table = get_output_table(spark, out_dir, "hourly_financial_impact", PERIOD_START)
    stored_df = table.replace(df, arranged=True).read()
    duplicates_table = get_output_table(spark, out_dir, "repeated_mart_ids").replace(
        find_duplicate_ids(stored_df)
    )
    if not duplicates_table.read().isEmpty():
        logger.warning(
            "some mart ids occur more than once; they are listed in %s",
            duplicates_table.path,
        )
    return stored_df


def hourly_financial_impact_corrected(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the hourly mart with each purchase counted once and exact reduction durations."""
    df = mart.build_mart_from_raw(RawTables(spark, data_dir), corrected=True)
    table = get_output_table(
        spark, out_dir, "hourly_financial_impact_corrected", PERIOD_START
    )
    return table.replace(df, audit=require_unique_ids, arranged=True).read()


def round_to_closest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``round_to_closest_hour`` SQL function and apply it to every event's bounds."""
    register_sql_functions(spark)
    rounded = build_log_history(RawTables(spark, data_dir).radius_log).rows.selectExpr(
        AREA_ID,
        EVENT_TIME,
        EVENT_END,
        f"round_to_closest_hour({EVENT_TIME}) AS rounded_start",
        f"round_to_closest_hour({EVENT_END}) AS rounded_end",
    )
    covered_hours = boundaries_crossed("rounded_start", "rounded_end", HOUR)
    return rounded.withColumn("covered_hours", covered_hours)


def extend_hour_calendar(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the calendar with gaps filled, extended to cover all facts and the frontfill month."""
    raw = RawTables(spark, data_dir)
    df = hours.completed_calendar(raw.hourly_periods, raw.radius_log, raw.purchases)
    return get_output_table(spark, out_dir, "completed_calendar").replace(df).read()


def consolidate_radius_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the radius logs of the order system and the app into one keyed log."""
    raw = RawTables(spark, data_dir)
    df = facts.consolidate_events(raw.radius_log, raw.read("app_radius_log"))
    return (
        get_output_table(spark, out_dir, "consolidated_radius_log").replace(df).read()
    )


def consolidate_purchases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the purchases of the order system and the app into one row per purchase."""
    raw = RawTables(spark, data_dir)
    df = facts.consolidated_purchases(raw.purchases, raw.read("app_purchases"))
    return get_output_table(spark, out_dir, "consolidated_purchases").replace(df).read()


def sync_purchase_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert app purchases into the order system's, evolving the table to the app's schema."""
    raw = RawTables(spark, data_dir)
    table = get_output_table(spark, out_dir, "synced_purchases")
    sources = ["app_purchases"] if table.version else ["purchases", "app_purchases"]
    for source in sources:
        upsert(
            table,
            facts.get_latest_purchases(raw.read(source)).drop(LOADED_AT),
            facts.PURCHASE_KEY,
        )
    return table.read()


def incremental_radius_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    backfill_from: TimestampLike | None = None,
    catch_up: Sequence[TimestampLike] = CATCH_UP_DATES,
) -> DataFrame:
    """Refresh the keyed radius log by upserting events from a one-day lookback window."""
    log = RawTables(spark, data_dir).radius_log
    warehouse = _open_warehouse(spark, out_dir)
    for replay_at in catch_up:
        refresh.refresh_radius_log(warehouse.radius_log, log, replay_at=replay_at)
    refresh.refresh_radius_log(warehouse.radius_log, log, backfill_from)
    warehouse.releases.release(warehouse.radius_log)
    return warehouse.radius_log.read()


def incremental_purchases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    backfill_from: TimestampLike | None = None,
    catch_up: Sequence[TimestampLike] = CATCH_UP_DATES,
) -> DataFrame:
    """Refresh the warehouse purchases by upserting from a one-day lookback window."""
    purchases = RawTables(spark, data_dir).purchases
    warehouse = _open_warehouse(spark, out_dir)
    for replay_at in catch_up:
        refresh.refresh_purchases(warehouse.purchases, purchases, replay_at=replay_at)
    refresh.refresh_purchases(warehouse.purchases, purchases, backfill_from)
    warehouse.releases.release(warehouse.purchases)
    return warehouse.purchases.read()


def backfill_purchases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    backfill_from: TimestampLike = "2024-02-10",
    catch_up: Sequence[TimestampLike] = CATCH_UP_DATES,
) -> DataFrame:
    """Backfill purchases and corrections missed by the lookback, starting at ``backfill_from``."""
    return incremental_purchases(spark, data_dir, out_dir, backfill_from, catch_up)


def purchase_refresh_preview(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    backfill_from: TimestampLike = "2024-02-10",
    catch_up: Sequence[TimestampLike] = CATCH_UP_DATES,
) -> DataFrame:
    """Preview what the next purchase refresh would cover and miss, to decide on a backfill."""
    purchases = RawTables(spark, data_dir).purchases
    table = _open_warehouse(spark, out_dir).purchases
    for replay_at in catch_up:
        refresh.refresh_purchases(table, purchases, replay_at=replay_at)
    return refresh.refresh_scope(table, purchases, backfill_from)


def incremental_hourly_impact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    backfill_from: TimestampLike | None = None,
    catch_up: Sequence[TimestampLike] = CATCH_UP_DATES,
    full_refresh: bool = False,
) -> DataFrame:
    """Refresh the whole warehouse and return the hourly mart, which matches a full rebuild.

    With ``full_refresh``, all five tables are rebuilt from all raw rows, without any cutoff.
    """
    raw = RawTables(spark, data_dir)
    warehouse = _open_warehouse(spark, out_dir)
    if full_refresh:
        warehouse.rebuild(raw.radius_log, raw.purchases, raw.hourly_periods)
    else:
        for replay_at in catch_up:
            warehouse.replay(raw, replay_at)
        warehouse.refresh(
            raw.radius_log, raw.purchases, raw.hourly_periods, backfill_from
        )
    return warehouse.mart.read()


def backfill_hourly_impact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    backfill_from: TimestampLike = "2024-02-10",
    catch_up: Sequence[TimestampLike] = CATCH_UP_DATES,
) -> DataFrame:
    """Backfill the whole warehouse from a date and report changes in the mart's daily totals."""
    out_dir = out_dir or new_scratch_path(spark)
    before = incremental_hourly_impact(spark, data_dir, out_dir, None, catch_up)
    after = incremental_hourly_impact(spark, data_dir, out_dir, backfill_from, ())
    return restated_days(before, after)


def timeline_delta_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_built_at: TimestampLike = "2024-03-31",
) -> DataFrame:
    """Update the stored timeline for the areas with new log rows and list the runs that changed.

    A timeline that does not exist yet is first built from the loads before ``first_built_at``.
    """
    log = RawTables(spark, data_dir).radius_log
    table = get_output_table(spark, out_dir, "run_timeline", "event_ended")
    if not table.version:
        refresh.refresh_timeline(table, filter_loaded_before(log, first_built_at))
    changes = refresh.refresh_timeline(table, log).selectExpr(
        AREA_ID,
        "event_started",
        "if(old IS NULL, 'insert', if(new IS NULL, 'delete', 'update')) AS change_type",
        "old.event_ended AS old_ended",
        "new.event_ended AS new_ended",
        f"old.{DEFAULT_RADIUS} AS old_default",
        f"new.{DEFAULT_RADIUS} AS new_default",
    )
    is_unchanged = expr("old_ended <=> new_ended AND old_default <=> new_default")
    return changes.where((col("change_type") != "update") | ~is_unchanged)


def full_warehouse_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_loaded_at: TimestampLike = "2024-04-09",
    csv_dir: str | None = None,
) -> DataFrame:
    """Load the CSV exports, publish staging, build and test the five tables, and summarize them.

    The exports are read from the ``*_csv`` tables or, if ``csv_dir`` is set, from its per-table
    subdirectories.
    """
    warehouse = _open_warehouse(spark, out_dir)
    warehouse.build(RawTables(spark, data_dir, csv_dir), csv_loaded_at)
    return warehouse.summary()


def full_refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    catch_up: Sequence[TimestampLike] = CATCH_UP_DATES,
) -> DataFrame:
    """Rebuild the warehouse in place from all raw rows, and count the rows added and removed.

    This recovers rows outside any lookback or backfill window and drops rows deleted at the source.
    If the warehouse does not exist yet, its scheduled refreshes are replayed first. The baseline is
    the last completed run, even when resuming after an interruption.
    """
    out_dir = out_dir or new_scratch_path(spark)
    warehouse = _open_warehouse(spark, out_dir)
    if warehouse.mart.name not in (before := warehouse.releases.latest()):
        incremental_hourly_impact(spark, data_dir, out_dir, catch_up=catch_up)
        before = warehouse.releases.latest()
    incremental_hourly_impact(spark, data_dir, out_dir, full_refresh=True)
    after = warehouse.releases.latest()
    return union_by_name(
        row_turnover(name, before[name], after[name]) for name in after
    )


def csv_files_to_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    radius_log_dir: str | None = None,
    purchases_dir: str | None = None,
    hours_dir: str | None = None,
    loaded_at: TimestampLike = "2024-04-09",
) -> DataFrame:
    """Build the hourly mart from three CSV directories, recording rejected files' invalid lines.

    The directories default to ``radius_log``, ``purchases`` and ``hourly_periods`` in ``data_dir``.
    Invalid lines go to the warehouse's ``csv_errors`` table. Later runs ingest new and fixed files.
    All rows are treated as a single load, so file arrival order does not matter.
    """
    input_dirs = {
        "radius_log": radius_log_dir,
        "purchases": purchases_dir,
        "hourly_periods": hours_dir,
    }
    lines = {
        table: read_lines(spark, input_dirs[table] or f"{data_dir}/{table}")
        for table in input_dirs
    }
    warehouse = _open_warehouse(spark, out_dir)
    warehouse.build_from_csv(lines, loaded_at)
    return warehouse.mart.read()


def publish_warehouse_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    catch_up: Sequence[TimestampLike] = CATCH_UP_DATES,
) -> DataFrame:
    """Refresh the warehouse and summarize the five published SQL views after each refresh."""
    raw = RawTables(spark, data_dir)
    warehouse = _open_warehouse(spark, out_dir)
    summaries = []
    for refresh_number, replay_at in enumerate([*catch_up, None], start=1):
        if replay_at is None:
            warehouse.refresh(raw.radius_log, raw.purchases, raw.hourly_periods)
        else:
            warehouse.replay(raw, replay_at)
        summary = warehouse.view_summary().select(
            lit(refresh_number).alias("refresh_number"), "*"
        )
        summaries.append(materialize(summary))
    return union_by_name(summaries)


def purchase_version_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    catch_up: Sequence[TimestampLike] = CATCH_UP_DATES,
) -> DataFrame:
    """Track every purchase version and its validity period, to explain restated figures."""
    purchases = RawTables(spark, data_dir).purchases
    path = f"{out_dir or new_scratch_path(spark)}/purchase_versions"
    table = Table(spark, path, versions.VALID_FROM, PURCHASE_ID)
    for replay_at in [*catch_up, None]:
        versions.refresh_versions(table, purchases, replay_at=replay_at)
    return table.read()
