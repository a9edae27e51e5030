"""Data quality and audit jobs for the sources and the warehouse."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from reachline.functions.clock import TimestampLike
from reachline.operators.relational import union_by_name
from reachline.plans import mart
from reachline.plans.facts import (
    EVENT_KEY,
    PURCHASE_KEY,
    get_latest_events,
    get_latest_purchases,
)
from reachline.plans.hours import Calendar
from reachline.plans.jobs import (
    CATCH_UP_DATES,
    incremental_purchases,
    incremental_radius_log,
)
from reachline.plans.runs import episodes, build_log_history, build_runs_from_log
from reachline.plans.timeline import (
    corrected_events,
    original_events,
    original_timeline,
)
from reachline.quality import checks, feeds, reconcile
from reachline.schemas import (
    AMOUNT,
    AREA_ID,
    AREA_HOUR_ID,
    EVENT_TIME,
    PERIOD_END,
    TIME_RECEIVED,
)
from reachline.session import materialize
from reachline.sources.raw import RawTables
from reachline.sources.store import get_output_table

_TIME_COLUMNS = {
    "radius_log": EVENT_TIME,
    "purchases": TIME_RECEIVED,
    "hourly_periods": PERIOD_END,
    "app_radius_log": EVENT_TIME,
    "app_purchases": TIME_RECEIVED,
}


def not_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the area id is not null in the staged log, the timeline and the events table."""
    log = RawTables(spark, data_dir).radius_log
    history = build_log_history(log)
    return checks.build_not_null_report(
        log, original_timeline(history), original_events(history)
    )


def unique_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the warehouse's three upsert keys for nulls, duplicates and conflicts."""
    raw = RawTables(spark, data_dir)
    return union_by_name(
        [
            checks.check_unique_key("radius_log", raw.radius_log, EVENT_KEY),
            checks.check_unique_key("purchases", raw.purchases, PURCHASE_KEY),
            checks.check_unique_key(
                "hourly_financial_impact", mart.build_mart_from_raw(raw), [AREA_HOUR_ID]
            ),
        ]
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: TimestampLike = "2024-04-01",
    stale_after_minutes: int = 1440,
) -> DataFrame:
    """Report each raw source's lag at ``as_of``, to detect stale data before a refresh."""
    raw = RawTables(spark, data_dir)
    return union_by_name(
        feeds.check_freshness(
            table, raw.read(table), time_column, as_of, stale_after_minutes
        )
        for table, time_column in _TIME_COLUMNS.items()
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of arrival delays in days, to help size the lookback window."""
    raw = RawTables(spark, data_dir)
    tables = ("radius_log", "purchases")
    return feeds.profile_load_delays(
        {table: (raw.read(table), _TIME_COLUMNS[table]) for table in tables}
    )


def quarantine_radius_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the raw log into clean and quarantine tables, and return the rejected rows."""
    validated_log = feeds.add_rejection_reason(RawTables(spark, data_dir).radius_log)
    accepted = validated_log.where("reason IS NULL")
    rejected = validated_log.where("reason IS NOT NULL")
    get_output_table(spark, out_dir, "clean_radius_log").replace(
        accepted.drop("reason")
    )
    return (
        get_output_table(spark, out_dir, "quarantined_radius_log")
        .replace(rejected)
        .read()
    )


def purchase_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the purchases that would distort or be excluded from the hourly mart, by violated rule."""
    raw = RawTables(spark, data_dir)
    return feeds.find_rule_violations(raw.purchases, raw.radius_log)


def log_silence_gaps(
    spark: SparkSession,
    data_dir: str,
    as_of: TimestampLike = "2024-04-01",
    silent_hours: int = 168,
) -> DataFrame:
    """Find long gaps in each area's log and the purchases attributed to a stale radius."""
    raw = RawTables(spark, data_dir)
    return feeds.find_event_gaps(
        raw.radius_log, raw.purchases, as_of, timedelta(hours=silent_hours)
    )


def kpi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily revenue and purchase counts between the purchases and both hourly marts."""
    raw = RawTables(spark, data_dir)
    purchases = materialize(
        get_latest_purchases(raw.purchases).select(AREA_ID, TIME_RECEIVED, AMOUNT)
    )
    history = build_log_history(raw.radius_log)
    calendar = Calendar.of(raw.hourly_periods)
    return reconcile.daily_kpis(
        raw.hourly_periods,
        purchases,
        mart.original_rows(original_events(history), purchases, calendar),
        mart.corrected_rows(corrected_events(history), purchases, calendar),
    )


def rounding_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reductions lost per area when their start and end times are rounded to hours."""
    return reconcile.rounding_losses(
        episodes(build_runs_from_log(RawTables(spark, data_dir).radius_log))
    )


def incremental_drift_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    catch_up: Sequence[TimestampLike] = CATCH_UP_DATES,
) -> DataFrame:
    """Refresh the purchases, then list those still missing or stale, with a backfill date."""
    stored_purchases = incremental_purchases(
        spark, data_dir, out_dir, catch_up=catch_up
    )
    return reconcile.purchase_drift(
        get_latest_purchases(RawTables(spark, data_dir).purchases), stored_purchases
    )


def radius_log_drift_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    catch_up: Sequence[TimestampLike] = CATCH_UP_DATES,
) -> DataFrame:
    """Refresh the radius log, then list missing or stale events, which can distort default radii."""
    stored_events = incremental_radius_log(spark, data_dir, out_dir, catch_up=catch_up)
    return reconcile.event_drift(
        get_latest_events(RawTables(spark, data_dir).radius_log), stored_events
    )
