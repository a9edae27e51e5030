"""Point-in-time reports combining purchases with the radius history. All take raw tables as input."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    hour,
    lead,
    least,
    lit,
    when,
)

from reachline.functions.clock import (
    HOUR,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROSECOND,
    MINUTE,
    WEEK,
    elapsed_micros,
    timestamp_literal,
)
from reachline.functions.money import cents, cents_to_euros
from reachline.operators.as_of import (
    as_of_join,
    add_prior_totals,
    add_prior_totals_at_instants,
)
from reachline.operators.ranking import describe_exactly
from reachline.operators.relational import union_by_name
from reachline.plans.facts import get_latest_purchases
from reachline.plans.runs import (
    episodes,
    build_log_history,
    build_runs_from_log,
    reduction_flag,
)
from reachline.reports.radii import default_changes
from reachline.schemas import (
    AMOUNT,
    AREA_ID,
    DEFAULT_RADIUS,
    TIME_DELIVERED,
    DISTANCE,
    EVENT_TIME,
    PURCHASE_ID,
    RADIUS,
    TIME_RECEIVED,
)
from reachline.session import checkpoint, get_shuffle_partitions


def _with_radius(log: DataFrame, purchases: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from deduplicated purchases and join the radius and default as of receipt."""
    radius_states = build_runs_from_log(log).rows.select(
        AREA_ID, col("run_start").alias(TIME_RECEIVED), RADIUS, DEFAULT_RADIUS
    )
    latest_purchases = get_latest_purchases(purchases).select(
        AREA_ID, TIME_RECEIVED, *columns
    )
    return as_of_join(
        latest_purchases, radius_states, AREA_ID, TIME_RECEIVED, [log, purchases]
    )


def get_radius_at_purchase(log: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return each purchase with the radius in effect and whether it was reduced or exceeded."""
    return _with_radius(log, purchases, PURCHASE_ID, DISTANCE).select(
        PURCHASE_ID,
        AREA_ID,
        TIME_RECEIVED,
        RADIUS,
        DEFAULT_RADIUS,
        reduction_flag(),
        (col(DISTANCE) > col(RADIUS)).alias("is_outside_radius"),
    )


def summarize_delivery_times_by_depth(
    log: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Compute exact delivery-time statistics by reduction depth and hour of day."""
    radius = col(RADIUS)
    default = col(DEFAULT_RADIUS)
    depth = when(radius >= default, "none").when(radius < default - radius, "deep")
    deliveries = (
        _with_radius(log, purchases, TIME_DELIVERED)
        .where(default.isNotNull() & (col(TIME_DELIVERED) >= col(TIME_RECEIVED)))
        .select(
            depth.otherwise("mild").alias("depth"),
            hour(TIME_RECEIVED).alias("hour_of_day"),
            elapsed_micros(TIME_RECEIVED, TIME_DELIVERED).alias("micros"),
        )
    )
    group_keys = ["depth", "hour_of_day"]
    percentiles = {"median": 0.5, "p90": 0.9}
    return describe_exactly(deliveries, group_keys, "micros", percentiles).select(
        *group_keys,
        col("size").alias("purchase_count"),
        *[
            (col(stat) / MICROS_PER_MINUTE).alias(f"{stat}_minutes")
            for stat in ("mean", *percentiles)
        ],
    )


def compute_order_load_at_changes(log: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count open orders at each radius change and orders received in the preceding hour."""
    changes = build_log_history(log).rows.where(col(RADIUS) != col("previous_radius"))
    changes = changes.selectExpr(
        AREA_ID,
        f"{EVENT_TIME} AS changed_at",
        "previous_radius AS old_radius",
        f"{RADIUS} new_radius",
    )
    order_deltas = (
        get_latest_purchases(purchases)
        .withColumn("travels", (col(TIME_DELIVERED) > col(TIME_RECEIVED)).cast("int"))
        .selectExpr(
            AREA_ID,
            f"""stack(2, {TIME_RECEIVED}, 1, travels, if(travels = 1, {TIME_DELIVERED}, NULL), 0, -1)
                AS (time, received, under_way)""",
        )
    )
    exclusive_end = col("changed_at") + MICROSECOND
    cutoffs = {"now": exclusive_end, "hour_ago": exclusive_end - HOUR}
    totals = add_prior_totals_at_instants(
        changes, cutoffs, order_deltas, AREA_ID, "time", [log, purchases]
    )
    return totals.selectExpr(
        *changes.columns,
        "now.under_way AS open_orders",
        "now.received - hour_ago.received AS recent_orders",
    )


def compare_episode_sales(log: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compare sales during each closed episode with the same interval one week earlier."""
    intervals = checkpoint(
        episodes(build_runs_from_log(log)).select(
            AREA_ID, "episode_start", "episode_end"
        )
    )
    start = col("episode_start")
    end = col("episode_end")
    increment = lit(1)
    facts = union_by_name(
        [
            get_latest_purchases(purchases).select(
                AREA_ID,
                col(TIME_RECEIVED).alias("time"),
                increment.alias("sold"),
                cents(AMOUNT).alias("cents"),
            ),
            intervals.select(AREA_ID, start.alias("time"), increment.alias("begun")),
            intervals.select(
                AREA_ID, (end - MICROSECOND).alias("time"), increment.alias("over")
            ),
        ]
    )
    cutoffs = {
        "start": start,
        "end": end,
        "prior_start": start - WEEK,
        "prior_end": end - WEEK,
    }
    totals = add_prior_totals_at_instants(
        intervals.dropna(), cutoffs, facts, AREA_ID, "time", [log, purchases]
    )

    def sum_in_interval(measure: str, prefix: str = "") -> Column:
        return col(f"{prefix}end")[measure] - col(f"{prefix}start")[measure]

    return totals.select(
        *intervals.columns,
        sum_in_interval("sold").alias("purchase_count"),
        cents_to_euros(sum_in_interval("cents")).alias("revenue"),
        sum_in_interval("sold", "prior_").alias("prior_purchase_count"),
        cents_to_euros(sum_in_interval("cents", "prior_")).alias("prior_revenue"),
        cents_to_euros(
            sum_in_interval("cents") - sum_in_interval("cents", "prior_")
        ).alias("revenue_variation"),
        (col("prior_end.begun") > col("prior_start.over")).alias("prior_was_reduced"),
    )


def compare_sales_around_default_changes(
    log: DataFrame, purchases: DataFrame, window_size: timedelta
) -> DataFrame:
    """Compare sales within ``window_size`` before and after each change to an existing default.

    Observed hours are clipped to the dataset's first and last purchase times, which exposes
    truncated windows. ``is_changed_again`` flags new defaults that end within ``window_size``.
    """
    changes = default_changes(build_runs_from_log(log)).where(
        "previous_default IS NOT NULL"
    )
    sales = get_latest_purchases(purchases).select(
        AREA_ID, TIME_RECEIVED, lit(1).alias("sold"), cents(AMOUNT).alias("cents")
    )
    changed_at = col("valid_from")
    cutoffs = {
        "earlier": changed_at - window_size,
        "change": changed_at,
        "later": changed_at + window_size,
    }
    min_time, max_time = purchases.agg(
        F.min(TIME_RECEIVED), F.max(TIME_RECEIVED)
    ).first()

    def compute_observed_hours(start: Column, end: Column) -> Column:
        clipped_bounds = greatest(start, timestamp_literal(min_time)), least(
            end, timestamp_literal(max_time or datetime.min)
        )
        return greatest(elapsed_micros(*clipped_bounds), lit(0)) / MICROS_PER_HOUR

    return add_prior_totals_at_instants(
        changes, cutoffs, sales, AREA_ID, TIME_RECEIVED, [log, purchases]
    ).select(
        *changes.columns,
        expr("change.sold - earlier.sold AS purchase_count_before"),
        expr("later.sold - change.sold AS purchase_count_after"),
        cents_to_euros("change.cents - earlier.cents").alias("revenue_before"),
        cents_to_euros("later.cents - change.cents").alias("revenue_after"),
        compute_observed_hours(changed_at - window_size, changed_at).alias(
            "observed_hours_before"
        ),
        compute_observed_hours(changed_at, changed_at + window_size).alias(
            "observed_hours_after"
        ),
        coalesce(col("valid_to") < changed_at + window_size, lit(False)).alias(
            "is_changed_again"
        ),
    )


def compute_event_study(
    log: DataFrame, purchases: DataFrame, max_offset_minutes: int, step_minutes: int
) -> DataFrame:
    """Count purchases in consecutive windows around the starts and ends of all closed episodes.

    For each episode, look up its area's cumulative purchase count before every window boundary.
    After summing across episodes, the difference between adjacent boundaries is the window's count.
    """
    offsets = expr(
        f"explode(sequence({-max_offset_minutes}, {max_offset_minutes}, {step_minutes}))"
    )
    time_shift = lit(MINUTE) * col("offset_minutes") - lit(WEEK) * col("weeks_back")
    closed_episodes = (
        episodes(build_runs_from_log(log))
        .select(AREA_ID, "episode_start", "episode_end")
        .dropna()
    )
    boundaries = (
        checkpoint(
            closed_episodes.repartition(
                get_shuffle_partitions(log.sparkSession), AREA_ID, "episode_start"
            )
        )
        .selectExpr(
            AREA_ID,
            "stack(2, 'start', episode_start, 'end', episode_end) AS (anchor, bound)",
        )
        .withColumn("offset_minutes", offsets)
        .withColumn("weeks_back", expr("explode(array(0, 1))"))
        .withColumn(TIME_RECEIVED, col("bound") + time_shift)
        .drop("bound")
    )
    sales = get_latest_purchases(purchases).select(
        AREA_ID, TIME_RECEIVED, lit(1).alias("sold")
    )
    totals = add_prior_totals(
        boundaries, sales, AREA_ID, TIME_RECEIVED, [boundaries, purchases]
    )
    anchors = log.sparkSession.sql("SELECT explode(array('start', 'end')) AS anchor")

    def count_in_window(weeks_back: int) -> Column:
        cumulative_count = when(col("weeks_back") == weeks_back, col("sold")).otherwise(
            0
        )
        total_at_start = F.sum(cumulative_count.cast("decimal(19,0)"))
        total_at_end = lead(total_at_start).over(
            Window.partitionBy("anchor").orderBy("offset_minutes")
        )
        return (total_at_end - total_at_start).cast("long")

    return (
        union_by_name([totals, anchors.withColumn("offset_minutes", offsets)])
        .groupBy("anchor", "offset_minutes")
        .agg(
            count_in_window(0).alias("purchase_count"),
            count_in_window(1).alias("prior_purchase_count"),
        )
        .dropna()
    )
