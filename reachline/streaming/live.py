"""Warehouse tables updated incrementally from the radius and purchase streams.

Rows may arrive weeks late and must still be included, which rules out watermarks. State is
therefore persisted in tables. Each micro-batch is upserted into the fact tables, where version
precedence is independent of arrival order, and downstream tables are updated from the changed
rows. Every step is idempotent, so a batch can safely be replayed after a restart.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from reachline.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    timestamp_literal,
    tick_start,
    to_tick,
)
from reachline.functions.money import cents
from reachline.operators.as_of import as_of_join
from reachline.operators.history import History
from reachline.operators.relational import union_by_name
from reachline.plans import facts
from reachline.plans.hours import Calendar
from reachline.plans.mart import SALES_COLUMNS, corrected_rows
from reachline.plans.mart_refresh import StoredMart, explode_area_days, days_of
from reachline.plans.revision import Revision
from reachline.plans.runs import episodes, build_event_history, build_run_history
from reachline.plans.timeline import corrected_events
from reachline.schemas import (
    AMOUNT,
    AREA_ID,
    DISTANCE,
    EVENT_END,
    EVENT_TIME,
    PERIOD_START,
    PURCHASE_ID,
    RADIUS,
    TIME_RECEIVED,
)
from reachline.session import materialize, run_concurrently
from reachline.sources.merge import replace_part, upsert
from reachline.sources.store import SIGN, UNDATED, Table


class LiveTables:
    """Tables stored under ``folder``, with one method per type of micro-batch update.

    Each folder is owned by a single streaming query, which calls the same method for every batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.radius_log = Table(spark, f"{folder}/radius_log", EVENT_TIME)
        self.purchases = Table(spark, f"{folder}/purchases", TIME_RECEIVED, PURCHASE_ID)
        self.sales = Table(spark, f"{folder}/hourly_sales", PERIOD_START)
        self.timeline = Table(spark, f"{folder}/run_timeline", "event_ended")
        self.episodes = Table(spark, f"{folder}/episodes", "episode_end")
        self.alerts = Table(spark, f"{folder}/alerts", "episode_end")
        self.findings = Table(spark, f"{folder}/out_of_radius", TIME_RECEIVED)
        self.events = Table(spark, f"{folder}/reduction_events", EVENT_END)
        self.mart = Table(spark, f"{folder}/hourly_impact", PERIOD_START)

    def update_radius_log(self, log_batch: DataFrame) -> None:
        """Upsert radius events, keeping the highest-precedence version of each."""
        events = facts.keyed_events(log_batch)
        upsert(
            self.radius_log,
            events,
            facts.EVENT_KEY,
            facts.get_precedence_columns(events, facts.EVENT_KEY),
        )

    def update_purchases(self, purchases: DataFrame) -> None:
        """Upsert purchases, keeping the highest-precedence version of each."""
        precedence = facts.get_precedence_columns(purchases, facts.PURCHASE_KEY)
        upsert(
            self.purchases,
            facts.sifted_purchases(purchases),
            facts.PURCHASE_KEY,
            precedence,
        )

    def update_sales(self, purchases: DataFrame) -> None:
        """Update hourly ``cents`` and counts, adding new purchase versions and retracting old ones."""
        self.update_purchases(purchases)
        key_columns = [PERIOD_START, AREA_ID]
        input_versions = {"purchases": self.purchases.version}
        purchase_changes = self.purchases.changes_since(
            self.sales.notes.get("purchases", 0)
        )
        if purchase_changes is None:
            all_purchases = self.purchases.read().withColumn(SIGN, lit(1))
            self.sales.replace(_compute_sales_deltas(all_purchases), input_versions)
            return
        deltas = materialize(_compute_sales_deltas(purchase_changes))
        days = self.sales.days_around(deltas)

        def read_affected_sales(table: Table) -> DataFrame:
            return table.read(days).join(deltas, key_columns, "semi")

        by_area_hour = union_by_name([deltas, read_affected_sales(self.sales)]).groupBy(
            AREA_ID, PERIOD_START
        )
        totals = by_area_hour.agg(*[F.sum(name).alias(name) for name in SALES_COLUMNS])
        replace_part(
            self.sales,
            read_affected_sales,
            totals.where("purchase_count > 0"),
            key_columns,
            input_versions,
        )

    def update_timeline(self, log_batch: DataFrame) -> None:
        """Recompute the runs that the batch may have changed."""
        revision, events = self._merge_log(log_batch)
        revision.store_runs(self.timeline, build_run_history(events))

    def update_alerts(self, log_batch: DataFrame, alert_minutes: int) -> None:
        """Raise, close or retract alerts for episodes longer than ``alert_minutes``.

        Open episodes are measured up to the latest event time across all areas, so they can
        exceed the threshold even in areas with no rows in the batch.
        """
        revision, events = self._merge_log(log_batch)
        runs = build_run_history(events)
        key_columns = [AREA_ID, "episode_start"]
        read_revised = partial(revision.covered, time="episode_start")
        episode_spans = episodes(runs).select(*key_columns, "episode_end", "min_radius")
        *_, latest_event_time = run_concurrently(
            self.spark,
            partial(revision.store_runs, self.timeline, runs),
            partial(
                replace_part, self.episodes, read_revised, episode_spans, key_columns
            ),
            self.radius_log.latest_time,
        )

        def read_revised_or_open(table: Table) -> DataFrame:
            return union_by_name(
                [
                    read_revised(table).dropna(subset="episode_end"),
                    table.read({UNDATED}),
                ]
            )

        effective_end = coalesce("episode_end", timestamp_literal(latest_event_time))
        exceeds_threshold = (
            effective_end > col("episode_start") + alert_minutes * MINUTE
        )
        replace_part(
            self.alerts,
            read_revised_or_open,
            read_revised_or_open(self.episodes).where(exceeds_threshold),
            key_columns,
        )

    def update_findings(self, log_batch: DataFrame, purchases: DataFrame) -> None:
        """Rerun the radius check for changed purchases and for area-days whose radius changed."""
        run_concurrently(
            self.spark,
            partial(self.update_timeline, log_batch),
            partial(self.update_purchases, purchases),
        )
        processed_versions = self.findings.notes
        input_versions = {
            "purchases": self.purchases.version,
            "timeline": self.timeline.version,
        }
        purchase_changes = self.purchases.changes_since(
            processed_versions.get("purchases", 0)
        )
        run_changes = self.timeline.changes_since(processed_versions.get("timeline", 0))
        if purchase_changes is None or run_changes is None:
            self.findings.replace(
                _find_purchases_beyond_radius(
                    self.purchases.read(), self.timeline.read()
                ),
                input_versions,
            )
            return
        changed_area_days = materialize(
            _find_changed_area_days(run_changes, self.purchases.days - {UNDATED})
        )
        day_purchases = self.purchases.read(days_of(changed_area_days)).withColumn(
            "day", to_tick(TIME_RECEIVED, DAY)
        )
        affected = day_purchases.join(changed_area_days, [AREA_ID, "day"], "semi").drop(
            "day"
        )
        candidates = materialize(
            union_by_name(
                [purchase_changes, affected.withColumn(SIGN, lit(1))]
            ).distinct()
        )
        days = self.findings.days_around(candidates) - {UNDATED}

        def read_affected_findings(table: Table) -> DataFrame:
            return table.read(days).join(candidates, PURCHASE_ID, "semi")

        active_runs = self.timeline.read_from(min(days, default=math.inf))
        findings = _find_purchases_beyond_radius(
            candidates.where(col(SIGN) > 0), active_runs
        )
        replace_part(
            self.findings,
            read_affected_findings,
            findings,
            [PURCHASE_ID],
            input_versions,
        )

    def update_mart(
        self, log_batch: DataFrame, purchases: DataFrame, calendar: Calendar
    ) -> None:
        """Recompute every hour of the corrected mart affected by the batch, regardless of age."""
        (revision, events), _ = run_concurrently(
            self.spark,
            partial(self._merge_log, log_batch),
            partial(self.update_purchases, purchases),
        )
        read_revised = partial(revision.covered, time=EVENT_TIME)
        run_concurrently(
            self.spark,
            partial(revision.store_runs, self.timeline, build_run_history(events)),
            partial(
                replace_part,
                self.events,
                read_revised,
                corrected_events(events),
                facts.EVENT_KEY,
            ),
        )
        inputs = self.radius_log, self.events, self.purchases, calendar
        StoredMart(self.mart, *inputs, corrected_rows).refresh()

    def _merge_log(self, log_batch: DataFrame) -> tuple[Revision, History]:
        """Upsert a batch of log rows and return the revision scope and the events to reprocess."""
        self.update_radius_log(log_batch)
        revision = Revision.of(self.timeline, log_batch)
        return revision, build_event_history(
            revision.log_rows(revision.nearby(self.radius_log))
        )


def _compute_sales_deltas(purchase_changes: DataFrame) -> DataFrame:
    """Aggregate purchase changes, weighted by ``sign``, into sales deltas per area and hour."""
    hour_start = tick_start(to_tick(TIME_RECEIVED, HOUR), HOUR).alias(PERIOD_START)
    return (
        purchase_changes.dropna(subset=[AREA_ID, TIME_RECEIVED])
        .groupBy(AREA_ID, hour_start)
        .agg(
            F.sum(cents(AMOUNT) * col(SIGN)).alias("cents"),
            F.sum(SIGN).alias("purchase_count"),
        )
    )


def _find_changed_area_days(run_changes: DataFrame, days: set[int]) -> DataFrame:
    """Return the distinct area-days affected by changed runs (see `explode_area_days`).

    If only a run's end time changed, only the interval between its old and new end is affected.
    """
    spans = run_changes.groupBy(AREA_ID, "event_started", RADIUS).agg(
        expr(f"if(sum({SIGN}) = 0, min(event_ended), event_started) AS start"),
        expr("if(count(event_ended) = count(*), max(event_ended), NULL) AS end"),
    )
    return explode_area_days(
        spans.dropna(subset="start"), "start", "end", days
    ).distinct()


def _find_purchases_beyond_radius(purchases: DataFrame, runs: DataFrame) -> DataFrame:
    valid_purchases = purchases.select(
        PURCHASE_ID, AREA_ID, TIME_RECEIVED, DISTANCE
    ).dropna()
    radii = runs.select(AREA_ID, col("event_started").alias(TIME_RECEIVED), RADIUS)
    return (
        as_of_join(valid_purchases, radii, AREA_ID, TIME_RECEIVED, [purchases, runs])
        .where(col(DISTANCE) > col(RADIUS))
        .withColumn("excess_meters", col(DISTANCE) - col(RADIUS))
        .drop(DISTANCE)
    )
