"""The hourly mart: sales and reductions per area and hour, with week-over-week changes.

Events are exploded into the hours they cover, unioned with the purchases and summed. This needs
one aggregation and no join, and a high-volume area's purchases are pre-aggregated before the shuffle.

*Area hours* are the mart's rows in exact units: the ``hour`` tick, ``cents``, ``purchase_count``,
``reduction_count`` and, under the corrected rules, ``reduced_micros``.

Rows can be partitioned by weekday and area group, with the partition id in the ``lane`` column.
Each partition holds all the rows needed for its aggregates and week-over-week changes, but only a
seventh of the days. After one repartition, rows can therefore be aggregated, compared and written
by day without another shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    explode,
    expr,
    sequence,
)

from reachline.functions.clock import (
    DAYS_PER_WEEK,
    HOUR,
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    MICROS_PER_HOUR,
    MICROSECOND,
    nearest_hour,
    tick_start,
    to_tick,
)
from reachline.functions.keys import surrogate_key
from reachline.functions.money import cents
from reachline.operators.relational import union_by_name
from reachline.plans.facts import get_latest_purchases
from reachline.plans.hours import Calendar
from reachline.plans.runs import build_log_history
from reachline.plans.timeline import corrected_events, original_events
from reachline.schemas import (
    AMOUNT,
    AREA_ID,
    AREA_HOUR_ID,
    DEFAULT_RADIUS,
    EVENT_END,
    EVENT_TIME,
    PERIOD_START,
    TIME_RECEIVED,
)
from reachline.session import checkpoint, run_concurrently
from reachline.sources.raw import RawTables

SALES_COLUMNS = ["cents", "purchase_count"]

_PARTITION_COLUMN = "lane"
_AREA_HOURS_PER_PARTITION = 250_000


def sales_aggregates() -> list[Column]:
    """Return the ``cents`` and ``purchase_count`` aggregate expressions for purchases."""
    return [F.sum(cents(AMOUNT)).alias("cents"), count("*").alias("purchase_count")]


def hourly_sales(purchases: DataFrame, time: str = TIME_RECEIVED) -> DataFrame:
    """Aggregate sales by area and ``hour`` of the ``time`` column, omitting hours without sales."""
    valid_purchases = purchases.dropna(subset=[AREA_ID, time])
    return valid_purchases.groupBy(AREA_ID, to_tick(time, HOUR).alias("hour")).agg(
        *sales_aggregates()
    )


def estimate_area_group_count(events: DataFrame, calendar: Calendar) -> int:
    """Estimate how many area groups are needed for each partition to fit in a task's memory."""
    area_count = events.agg(approx_count_distinct(AREA_ID)).first()[0]
    return (
        area_count
        * calendar.hours.count()
        // (DAYS_PER_WEEK * _AREA_HOURS_PER_PARTITION)
        + 1
    )


def with_prior_week(area_hours: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add a ``prior`` struct with the area's measures seven days earlier, or null if no row exists.

    Expects one row per area and hour, so each window holds at most one row per week.
    """
    area_keys = ", ".join(_area_key_columns(area_hours))
    window = f"OVER (PARTITION BY {area_keys}, hour % {HOURS_PER_WEEK} ORDER BY hour)"
    lagged_measures = ", ".join(
        f"lag({measure}) {window} AS {measure}" for measure in measures
    )
    is_prior_week = f"lag(hour) {window} = hour - {HOURS_PER_WEEK}"
    return area_hours.selectExpr(
        "*", f"if({is_prior_week}, struct({lagged_measures}), NULL) AS prior"
    )


def corrected_area_hours(
    events: DataFrame,
    purchases: DataFrame,
    calendar: Calendar,
    groups: int | None = None,
) -> DataFrame:
    """Build area hours, counting each purchase once and each reduction's exact hourly overlap."""
    hour_start = f"hour * {MICROS_PER_HOUR}"
    hour_end = f"(hour + 1) * {MICROS_PER_HOUR}"
    overlap = f"least(end, {hour_end}) - greatest(start, {hour_start})"
    hour_bounds = expr(f"start DIV {MICROS_PER_HOUR}"), expr(
        f"(end - 1) DIV {MICROS_PER_HOUR}"
    )
    event_hours = calendar.spread(_with_event_bounds(events), *hour_bounds).selectExpr(
        AREA_ID,
        "hour",
        "int(hour BETWEEN first_hour AND last_hour) AS events",
        f"if(hour BETWEEN first_hour AND last_hour, {DEFAULT_RADIUS}, NULL) AS {DEFAULT_RADIUS}",
        f"if(is_radius_reduction = 1, {overlap}, 0) AS reduced_micros",
        "coalesce(is_radius_reduction, 0) AS reduction_count",
    )
    return _aggregate_area_hours(
        event_hours, _sold(purchases, to_tick(TIME_RECEIVED, HOUR)), groups
    ).drop("events")


def build_original_area_hours(
    events: DataFrame,
    purchases: DataFrame,
    calendar: Calendar,
    groups: int | None = None,
) -> DataFrame:
    """Build area hours using the original rules, with one ``totals`` entry per default radius.

    An hour is covered by a real event, a frontfill event or both. The rules count every
    event-purchase pair, so sales fan out per event and reductions per purchase. A purchase exactly
    on the hour also counts in the previous hour.
    """
    event_hours = _explode_covered_hours(events, calendar).selectExpr(
        AREA_ID,
        "hour",
        "1 AS events",
        "int(is_frontfill = 'TRUE') AS frontfills",
        f"if(is_frontfill = 'TRUE', NULL, {DEFAULT_RADIUS}) AS real_default",
        f"if(is_frontfill = 'TRUE', {DEFAULT_RADIUS}, NULL) AS frontfill_default",
        "if(is_frontfill = 'TRUE', NULL, is_radius_reduction) AS flag",
        "if(is_radius_reduction = 1, event_duration, 0) AS duration",
    )
    purchase_hours = sequence(
        to_tick(col(TIME_RECEIVED) - MICROSECOND, HOUR), to_tick(TIME_RECEIVED, HOUR)
    )

    def build_entry(
        default_radius: str,
        reduction_flag: str,
        duration: str = "duration",
        event_count: int = 1,
    ) -> str:
        return f"""struct(
            {default_radius} AS {DEFAULT_RADIUS},
            cents * {event_count} AS cents,
            purchase_count * {event_count} AS purchase_count,
            {duration} * greatest(purchase_count, 1) AS reduction_duration,
            {reduction_flag} * greatest(purchase_count, 1) AS reduction_count
        )"""

    real_entry = build_entry("real_default", "flag")
    frontfill_entry = build_entry("frontfill_default", "0", "0")
    combined_entry = build_entry("real_default", "coalesce(flag, 0)", event_count=2)
    totals = f"""CASE WHEN frontfills = 0 THEN array({real_entry})
                      WHEN events = 1 THEN array({frontfill_entry})
                      WHEN real_default <=> frontfill_default THEN array({combined_entry})
                      ELSE array({real_entry}, {frontfill_entry}) END AS totals"""
    area_hours = _aggregate_area_hours(
        event_hours, _sold(purchases, explode(purchase_hours)), groups
    )
    return area_hours.selectExpr(*_area_key_columns(area_hours), "hour", totals)


def original_rows(
    events: DataFrame,
    purchases: DataFrame,
    calendar: Calendar,
    groups: int | None = None,
) -> DataFrame:
    """Build the mart's area rows using the original rules.

    Expects `original_events` and deduplicated purchases. If an hour had two default radii a week
    earlier, each produces a week-over-week row. With ``groups`` (see `estimate_area_group_count`),
    the rows are partitioned by weekday and area group.
    """
    area_hours = (
        with_prior_week(
            build_original_area_hours(events, purchases, calendar, groups), ["totals"]
        )
        .selectExpr(AREA_ID, "hour", "totals", "explode_outer(prior.totals) AS prior")
        .selectExpr(AREA_ID, "hour", "prior", "inline(totals)")
    )
    return _to_mart_rows(area_hours, "reduction_duration")


def corrected_rows(
    events: DataFrame,
    purchases: DataFrame,
    calendar: Calendar,
    groups: int | None = None,
) -> DataFrame:
    """Build the mart's corrected area rows from `corrected_events` and deduplicated purchases."""
    area_hours = corrected_area_hours(events, purchases, calendar, groups)
    area_hours_with_prior = with_prior_week(
        area_hours, [*SALES_COLUMNS, "reduced_micros", "reduction_count"]
    )
    mart = _to_mart_rows(area_hours_with_prior, "reduced_micros")
    duration_columns = ["reduction_duration", "reduction_duration_wow_variation"]
    return mart.withColumns(
        {name: col(name) / MICROS_PER_HOUR for name in duration_columns}
    )


def with_uncovered_hours(
    area_rows: DataFrame, events: DataFrame, calendar: Calendar
) -> DataFrame:
    """Add a placeholder row with a null area for each calendar hour that no event covers."""
    covered = _explode_covered_hours(events, calendar).select("hour").distinct()
    zero_measures = [
        f"0 AS {name}" for name in ("revenue", "purchase_count", "reduction_duration")
    ]
    uncovered = calendar.hours.join(covered, "hour", "anti")
    placeholders = _with_surrogate_key(
        uncovered.selectExpr("hour", f"string(NULL) AS {AREA_ID}", *zero_measures)
    )
    return union_by_name([area_rows, placeholders])


def build_mart_from_raw(raw: RawTables, corrected: bool = False) -> DataFrame:
    """Build the full, partitioned mart from the raw tables using the original or corrected rules."""
    classify_events = corrected_events if corrected else original_events
    build_rows = corrected_rows if corrected else original_rows
    events, calendar = run_concurrently(
        raw.spark,
        lambda: checkpoint(classify_events(build_log_history(raw.radius_log))),
        lambda: Calendar.of(raw.hourly_periods),
    )
    groups = estimate_area_group_count(events, calendar)
    area_rows = build_rows(
        events, get_latest_purchases(raw.purchases), calendar, groups
    )
    return with_uncovered_hours(area_rows, events, calendar)


def build_area_hours_from_raw(
    raw: RawTables, purchases: DataFrame | None = None
) -> DataFrame:
    """Build `corrected_area_hours`, the input to most reports and models, from the raw tables.

    Pass the deduplicated ``purchases`` if they have already been computed.
    """
    return corrected_area_hours(
        corrected_events(build_log_history(raw.radius_log)),
        get_latest_purchases(raw.purchases) if purchases is None else purchases,
        Calendar.of(raw.hourly_periods),
    )


def _with_event_bounds(events: DataFrame) -> DataFrame:
    """Add each event's bounds in microseconds and its first and last hour after rounding."""
    return events.withColumns(
        {
            "start": to_tick(EVENT_TIME, MICROSECOND),
            "end": to_tick(EVENT_END, MICROSECOND),
            "first_hour": nearest_hour(EVENT_TIME),
            "last_hour": nearest_hour(EVENT_END) - 1,
        }
    )


def _explode_covered_hours(events: DataFrame, calendar: Calendar) -> DataFrame:
    return calendar.spread(
        _with_event_bounds(events), col("first_hour"), col("last_hour")
    )


def _sold(purchases: DataFrame, hour: Column) -> DataFrame:
    return purchases.select(
        AREA_ID,
        hour.alias("hour"),
        cents(AMOUNT).alias("cents"),
        expr("1 AS purchase_count"),
    )


def _area_key_columns(df: DataFrame) -> list[str]:
    """Return the area id and, if present, the partition column; grouping by both avoids a shuffle."""
    return (
        [AREA_ID, _PARTITION_COLUMN] if _PARTITION_COLUMN in df.columns else [AREA_ID]
    )


def _partition_area_hours(
    event_hours: DataFrame, sales: DataFrame, groups: int
) -> DataFrame:
    # Pre-aggregate sales so that high-volume areas do not skew their partitions.
    sales_totals = sales.groupBy(AREA_ID, "hour").agg(
        *[F.sum(name).alias(name) for name in SALES_COLUMNS]
    )
    weekday = f"pmod(hour DIV {HOURS_PER_DAY}, {DAYS_PER_WEEK})"
    partition_id = expr(f"int({weekday} * {groups} + pmod(hash({AREA_ID}), {groups}))")
    df = union_by_name([event_hours, sales_totals.dropna(subset="hour")]).withColumn(
        _PARTITION_COLUMN, partition_id
    )
    return df.repartitionById(DAYS_PER_WEEK * groups, col(_PARTITION_COLUMN))


def _aggregate_area_hours(
    event_hours: DataFrame, sales: DataFrame, groups: int | None
) -> DataFrame:
    """Sum the event and sales measures for every area and hour that an event covers.

    Each default radius column is non-null in at most one row per group, so summing preserves it.
    """
    measures = [name for name in event_hours.columns if name not in (AREA_ID, "hour")]
    agg_exprs = [f"sum({name}) AS {name}" for name in measures]
    agg_exprs += [f"coalesce(sum({name}), 0) AS {name}" for name in SALES_COLUMNS]
    df = (
        union_by_name([event_hours, sales])
        if groups is None
        else _partition_area_hours(event_hours, sales, groups)
    )
    totals = df.groupBy(*_area_key_columns(df), "hour").agg(*map(expr, agg_exprs))
    return totals.where("events > 0")


def _with_surrogate_key(area_hours: DataFrame) -> DataFrame:
    with_period_start = area_hours.withColumn(
        PERIOD_START, tick_start("hour", HOUR)
    ).drop("hour")
    return with_period_start.withColumn(
        AREA_HOUR_ID, surrogate_key(PERIOD_START, AREA_ID)
    )


def _to_mart_rows(area_hours_with_prior: DataFrame, duration_column: str) -> DataFrame:
    return _with_surrogate_key(area_hours_with_prior).selectExpr(
        AREA_HOUR_ID,
        PERIOD_START,
        AREA_ID,
        DEFAULT_RADIUS,
        "double(cents) / 100 AS revenue",
        "purchase_count",
        f"{duration_column} AS reduction_duration",
        "reduction_count",
        "double(cents - prior.cents) / 100 AS revenue_wow_variation",
        "purchase_count - prior.purchase_count AS purchase_count_wow_variation",
        f"{duration_column} - prior.{duration_column} AS reduction_duration_wow_variation",
        "reduction_count - prior.reduction_count AS reduction_count_wow_variation",
    )
