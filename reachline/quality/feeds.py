"""Data quality checks for the raw feeds: freshness, late-arriving data, invalid rows and event gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from reachline.functions.clock import (
    WEEK,
    TimestampLike,
    add_month,
    boundaries_crossed,
    timestamp_literal,
    to_tick,
)
from reachline.functions.money import cents_to_euros
from reachline.operators.relational import lookup_join, union_by_name
from reachline.operators.spans import spread, overlapping_tick_range
from reachline.plans.facts import EVENT_KEY, get_latest_purchases
from reachline.plans.mart import sales_aggregates
from reachline.plans.runs import build_log_history
from reachline.schemas import (
    AMOUNT,
    AREA_ID,
    TIME_DELIVERED,
    DISTANCE,
    EVENT_END,
    EVENT_TIME,
    LOADED_AT,
    PURCHASE_ID,
    RADIUS,
    RADIUS_EVENT_SCHEMA,
    TIME_RECEIVED,
)
from reachline.session import checkpoint, materialize


def check_freshness(
    source_name: str,
    df: DataFrame,
    time: str,
    as_of: TimestampLike,
    stale_after_minutes: int,
) -> DataFrame:
    """Return a one-row report of the lag between ``as_of`` and the latest ``time`` loaded by then."""
    if LOADED_AT in df.columns:
        df = df.where(col(LOADED_AT) <= timestamp_literal(as_of))
    lag_minutes = boundaries_crossed(F.max(time), timestamp_literal(as_of))
    return df.agg(
        lit(source_name).alias("source_table"),
        count("*").alias("visible_rows"),
        F.max(time).alias("latest_time"),
        lag_minutes.alias("lag_minutes"),
        (lag_minutes.isNull() | (lag_minutes > stale_after_minutes)).alias("is_stale"),
    )


def profile_load_delays(sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Count each source's rows by the delay in days between its time column and the load time.

    ``caught_share`` is the fraction of rows that a lookback window of that many days would capture.
    """
    delays = union_by_name(
        df.dropna(subset=time_column).select(
            lit(source_name).alias("source_table"),
            expr(
                f"greatest(datediff(date({LOADED_AT}), date({time_column})), 0)"
            ).alias("days_late"),
        )
        for source_name, (df, time_column) in sources.items()
    )
    delay_counts = delays.groupBy("source_table", "days_late").agg(
        count("*").alias("row_count")
    )
    source_window = Window.partitionBy("source_table")
    total_rows = F.sum("row_count")
    cumulative_share = total_rows.over(
        source_window.orderBy("days_late")
    ) / total_rows.over(source_window)
    return delay_counts.withColumn("caught_share", cumulative_share)


def add_rejection_reason(log: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each raw log row; it is null for accepted rows."""
    # Materialized row ids break ties between exact duplicates, so that only one is accepted.
    log_with_ids = materialize(log.withColumn("row_id", monotonically_increasing_id()))
    duplicate_keys = (
        log_with_ids.dropna(subset=RADIUS_EVENT_SCHEMA.names)
        .groupBy(*EVENT_KEY)
        .agg(
            F.max(struct(LOADED_AT, RADIUS, "row_id")).alias("winner"),
            count("*").alias("n"),
        )
        .where("n > 1")
    )
    reason = (
        when(isnull(AREA_ID), "null_area")
        .when(isnull(EVENT_TIME), "null_time")
        .when(isnull(RADIUS), "null_radius")
        .when(isnull("winner") | (col("row_id") == col("winner.row_id")), None)
        .when(col(RADIUS) == col("winner")[RADIUS], "duplicate")
        .when(col(LOADED_AT) == col("winner")[LOADED_AT], "conflict")
        .otherwise("superseded")
    )
    return lookup_join(log_with_ids, duplicate_keys, EVENT_KEY).select(
        *log.columns, reason.alias("reason")
    )


def find_rule_violations(purchases: DataFrame, log: DataFrame) -> DataFrame:
    """Validate the latest version of each purchase and return one row per rule violation."""
    rules = {
        "missing_area": isnull(AREA_ID),
        "unknown_area": isnotnull(AREA_ID) & isnull("is_logged"),
        "missing_time": isnull(TIME_RECEIVED),
        "missing_amount": isnull(AMOUNT),
        "negative_amount": col(AMOUNT) < 0,
        "negative_distance": col(DISTANCE) < 0,
        "delivered_before_received": col(TIME_DELIVERED) < col(TIME_RECEIVED),
    }
    logged_areas = log.select(AREA_ID, lit(True).alias("is_logged")).distinct()
    violations = array(
        *[when(is_violated, rule_name) for rule_name, is_violated in rules.items()]
    )
    return (
        lookup_join(
            get_latest_purchases(purchases), logged_areas, [AREA_ID], sized_by=purchases
        )
        .select(PURCHASE_ID, explode(violations).alias("rule_name"), AREA_ID)
        .dropna(subset="rule_name")
    )


def find_event_gaps(
    log: DataFrame, purchases: DataFrame, as_of: TimestampLike, gap_threshold: timedelta
) -> DataFrame:
    """Return the long gaps between an area's events, with the sales attributed to the stale radius."""
    gaps = checkpoint(
        build_log_history(log)
        .rows.select(
            AREA_ID,
            col(EVENT_TIME).alias("gap_start"),
            coalesce(EVENT_END, timestamp_literal(as_of)).alias("gap_end"),
            isnull(EVENT_END).alias("is_open"),
        )
        .where(col("gap_end") > col("gap_start") + gap_threshold)
    )
    # Bin the range join by week. Long gaps do not overlap, so each purchase matches only a few.
    gap_weeks = spread(
        gaps, *overlapping_tick_range("gap_start", "gap_end", WEEK), "week"
    )
    week_bin = {"week": to_tick(TIME_RECEIVED, WEEK)}
    latest_purchases = get_latest_purchases(purchases).withColumns(week_bin)
    all_versions = purchases.withColumns(week_bin)
    received_at = col(TIME_RECEIVED)
    sales = (
        lookup_join(
            latest_purchases,
            gap_weeks,
            [AREA_ID, "week"],
            "inner",
            sized_by=all_versions,
        )
        .where((received_at >= col("gap_start")) & (received_at < col("gap_end")))
        .groupBy(AREA_ID, "gap_start")
        .agg(
            *sales_aggregates(),
            count_if(received_at >= add_month("gap_start")).alias("beyond"),
        )
    )
    return gaps.join(sales, [AREA_ID, "gap_start"], "left").select(
        *gaps.columns,
        zeroifnull("purchase_count").alias("purchase_count"),
        cents_to_euros(zeroifnull("cents")).alias("revenue"),
        zeroifnull("beyond").alias("beyond_frontfill_count"),
    )
