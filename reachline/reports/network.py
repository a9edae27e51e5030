"""Reports on radius reductions across all areas."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from reachline.functions.clock import (
    HOUR,
    MICROS_PER_HOUR,
    TimestampLike,
    boundaries_crossed,
    timestamp_literal,
    tick_start,
    to_tick,
)
from reachline.operators.history import History, previous_non_null, running_total
from reachline.operators.relational import union_by_name
from reachline.operators.spans import split_by_month
from reachline.plans.runs import build_runs_from_log
from reachline.schemas import AREA_ID, PERIOD_START
from reachline.session import checkpoint


def count_concurrent_reductions(log: DataFrame, periods: DataFrame) -> DataFrame:
    """Count reduced areas per calendar hour: at the start, at peak and distinct over the hour."""
    reduced_runs = (
        build_runs_from_log(log)
        .where("is_reduced")
        .scan(last_reduced_until=previous_non_null("run_end"))
        .rows
    )
    hour_start = tick_start(to_tick("run_start", HOUR), HOUR)
    # Count each area once: skip it if it was already reduced at the start of the hour or since.
    is_newly_reduced = (col("run_start") > hour_start) & (
        coalesce("last_reduced_until", hour_start) <= hour_start
    )
    deltas = reduced_runs.withColumn("joins_hour", is_newly_reduced).selectExpr(
        "stack(2, run_start, 1, joins_hour, run_end, -1, false) AS (time, step, joins_hour)"
    )
    hour_markers = periods.select(
        col(PERIOD_START).alias("time"), lit(True).alias("opens_hour")
    )
    net_deltas = (
        union_by_name([deltas.dropna(subset="time"), hour_markers])
        .groupBy("time")
        .agg(
            F.sum("step").alias("step"),
            count_if("joins_hour").alias("joining"),
            bool_or("opens_hour").alias("opens_hour"),
        )
    )
    running_counts = History.of(net_deltas, [], ["time"], [log, periods]).scan(
        level=running_total("step")
    )
    count_at_start = F.max(when(col("opens_hour"), col("level")))
    return (
        running_counts.rows.groupBy(
            tick_start(to_tick("time", HOUR), HOUR).alias(PERIOD_START)
        )
        .agg(
            count_at_start.alias("reduced_at_start"),
            F.max("level").alias("peak_reduced"),
            min_by("time", struct(-col("level"), "time")).alias("peak_at"),
            (count_at_start + F.sum("joining")).alias("areas_touched"),
        )
        .dropna(subset="reduced_at_start")
    )


def rank_reduced_areas(runs: History, top_n: int) -> DataFrame:
    """Return each month's ``top_n`` areas by total time in closed reduced runs."""
    monthly_totals = checkpoint(
        split_by_month(runs.rows.where("is_reduced"), "run_start", "run_end")
        .groupBy("month_start", AREA_ID)
        .agg(F.sum("micros").alias("micros"))
    )
    network_micros = F.sum(col("micros").cast("decimal(19,0)")).cast("double")
    network_totals = monthly_totals.groupBy("month_start").agg(
        network_micros.alias("network_micros")
    )
    rank_window = Window.partitionBy("month_start").orderBy(desc("micros"), AREA_ID)
    return (
        monthly_totals.withColumn("area_rank", row_number().over(rank_window))
        .where(col("area_rank") <= top_n)
        .join(network_totals, "month_start")
        .select(
            "month_start",
            "area_rank",
            AREA_ID,
            (col("micros") / MICROS_PER_HOUR).alias("reduced_hours"),
            (col("micros") / col("network_micros")).alias("network_share"),
        )
    )


def compute_survival_curve(episodes: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Compute the Kaplan-Meier curve of episode durations, censoring open episodes at ``as_of``."""
    duration_minutes = boundaries_crossed(
        "episode_start", coalesce("episode_end", timestamp_literal(as_of))
    )
    duration_counts = checkpoint(
        episodes.groupBy(duration_minutes.alias("duration_minutes")).agg(
            count("*").alias("leaving"), count("episode_end").alias("ended_count")
        )
    )
    episode_count = duration_counts.agg(F.sum("leaving")).first()[0] or 0
    curve = (
        History.of(duration_counts, [], ["duration_minutes"])
        .scan(gone=running_total("leaving"))
        .with_columns(at_risk_count=f"{episode_count} - gone + leaving")
        .scan(log_survival=running_total("log1p(-ended_count / at_risk_count)"))
    )
    return curve.rows.where("ended_count > 0").selectExpr(
        "duration_minutes",
        "at_risk_count",
        "ended_count",
        "if(ended_count < at_risk_count, exp(log_survival), 0) AS survival",
    )
