"""Wall-clock arithmetic on timestamps without a time zone.

Spark's ``date_trunc`` and ``timestampdiff`` use the session time zone, which shifts timestamps
around DST transitions. These functions count whole units ("ticks") from a fixed origin instead,
so results are independent of the session time zone. Ticks also make cheap join keys.
"""

from collections.abc import Collection
from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_function, expr, lit, trunc

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

DAYS_PER_WEEK = WEEK // DAY
HOURS_PER_DAY = DAY // HOUR
HOURS_PER_WEEK = WEEK // HOUR
MICROS_PER_MINUTE = MINUTE // MICROSECOND
MICROS_PER_HOUR = HOUR // MICROSECOND

# Midnight on a Monday before any real timestamp, so ticks are non-negative and weeks start Monday.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

ColumnOrSql = Column | str
TimestampLike = datetime | date | str


def as_column(value: ColumnOrSql) -> Column:
    """Convert a column name or SQL expression to a Column; return a Column unchanged."""
    return expr(value) if isinstance(value, str) else value


def as_datetime(value: TimestampLike) -> datetime:
    """Convert a date, naive datetime or ISO string to a datetime."""
    return datetime.fromisoformat(str(value))


def timestamp_literal(value: TimestampLike | None) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal. ``lit`` would apply the system time zone."""
    if value is None:
        return lit(None).cast("timestamp_ntz")
    return expr(f"TIMESTAMP_NTZ '{as_datetime(value)}'")


def integer_divide(dividend: ColumnOrSql, divisor: int | timedelta) -> Column:
    """Divide a number or interval, truncating the quotient towards zero."""
    return call_function("div", dividend, lit(divisor))


def to_tick(time: ColumnOrSql, unit: timedelta) -> Column:
    """Return the index of the minute, hour, day or week containing ``time``."""
    return integer_divide(as_column(time) - expr(_ORIGIN), unit)


def tick_start(tick: ColumnOrSql, unit: timedelta) -> Column:
    """Return the start timestamp of a tick; the inverse of `to_tick`."""
    return expr(_ORIGIN) + lit(unit) * as_column(tick)


def is_in_ticks(tick: ColumnOrSql, ticks: Collection[int]) -> Column:
    """Test membership like ``isin``, using one range predicate per run of consecutive ticks."""
    range_starts = sorted(n for n in ticks if n - 1 not in ticks)
    range_ends = sorted(n for n in ticks if n + 1 not in ticks)
    return reduce(
        or_, map(as_column(tick).between, range_starts, range_ends), lit(False)
    )


def to_day_tick(time: date) -> int:
    """Convert a date or datetime to a day tick."""
    return time.toordinal() - 1


def day_tick_to_date(day_tick: ColumnOrSql) -> Column:
    """Convert a day tick to a calendar date."""
    return tick_start(day_tick, DAY).cast("date")


def hour_of_week(hour_tick: ColumnOrSql) -> Column:
    """Convert an hour tick to the hour of week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return (as_column(hour_tick) % HOURS_PER_WEEK).cast("int")


def boundaries_crossed(
    start: ColumnOrSql, end: ColumnOrSql, unit: timedelta = MINUTE
) -> Column:
    """Count the ``unit`` boundaries crossed; for example, 00:00:59 to 00:01:00 is one minute."""
    return to_tick(end, unit) - to_tick(start, unit)


def elapsed_micros(start: ColumnOrSql, end: ColumnOrSql) -> Column:
    """Return the exact duration from ``start`` to ``end`` in microseconds."""
    return integer_divide(as_column(end) - as_column(start), MICROSECOND)


def nearest_hour(time: ColumnOrSql) -> Column:
    """Return the tick of the nearest hour, rounding half up."""
    return to_tick(as_column(time) + HOUR / 2, HOUR)


def add_month(time: ColumnOrSql) -> Column:
    """Add one calendar month, preserving the time of day and clamping to the month's last day."""
    return as_column(time) + expr("INTERVAL 1 MONTH")


def month_start(time: ColumnOrSql) -> Column:
    """Return the first day of the month containing ``time``, as a date."""
    return trunc(as_column(time).cast("date"), "month")


def previous_midnight(time: ColumnOrSql) -> Column:
    """Return 00:00 on the day before ``time``."""
    return tick_start(to_tick(time, DAY) - 1, DAY)


def register_sql_functions(spark: SparkSession) -> None:
    """Register the SQL UDF ``round_to_closest_hour(time)``. Spark inlines it into each query."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION round_to_closest_hour(moment TIMESTAMP_NTZ)
        RETURNS TIMESTAMP_NTZ
        RETURN {_ORIGIN}
            + INTERVAL 1 HOUR * ((moment - {_ORIGIN} + INTERVAL 30 MINUTES) DIV INTERVAL 1 HOUR)
        """)
