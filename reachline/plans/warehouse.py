"""Build and refresh the five warehouse tables in dependency order."""

import logging
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, isnull, lit

from reachline.functions.clock import TimestampLike, timestamp_literal
from reachline.operators.relational import union_by_name
from reachline.plans.facts import keyed_events, sifted_purchases
from reachline.plans.hours import Calendar, is_clock_hour
from reachline.plans.mart import original_rows
from reachline.plans.mart_refresh import StoredMart
from reachline.plans.refresh import is_replayed, refresh_purchases, refresh_radius_log
from reachline.plans.runs import build_event_history
from reachline.plans.timeline import original_events, original_timeline
from reachline.quality.checks import build_not_null_report
from reachline.schemas import (
    AREA_ID,
    EVENT_TIME,
    LOADED_AT,
    PERIOD_START,
    PURCHASE_ID,
    RAW_TABLE_SCHEMAS,
    TIME_RECEIVED,
    RECORD_SCHEMAS,
)
from reachline.session import run_concurrently
from reachline.sources.csv_load import CsvLoader
from reachline.sources.raw import RawTables, filter_loaded_before
from reachline.sources.releases import Releases
from reachline.sources.staging import publish_view
from reachline.sources.store import Table

logger = logging.getLogger(__name__)

_TIME_COLUMNS = {EVENT_TIME, TIME_RECEIVED, "event_started", PERIOD_START}


class Warehouse:
    """The warehouse tables under ``folder``. Every method is safe to rerun after an interruption."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.radius_log = Table(spark, f"{folder}/keyed_radius_log", EVENT_TIME)
        self.purchases = Table(
            spark, f"{folder}/keyed_purchases", TIME_RECEIVED, PURCHASE_ID
        )
        self.timeline = Table(spark, f"{folder}/default_radius_timeline")
        self.events = Table(spark, f"{folder}/reduction_events")
        self.mart = Table(spark, f"{folder}/hourly_financial_impact", PERIOD_START)
        self.checks = Table(spark, f"{folder}/not_null_checks")
        self.csv_errors = Table(spark, f"{folder}/csv_errors")
        self.tables = [
            self.radius_log,
            self.purchases,
            self.timeline,
            self.events,
            self.mart,
        ]
        self.releases = Releases(spark, f"{folder}/releases", self.tables)

    def publish(self) -> None:
        """Register the five tables as SQL views in this session, as of the last completed run.

        The views then track every run of this Spark application. Call this again to pick up later
        runs of another application.
        """
        self.releases.publish()

    def refresh(
        self,
        log: DataFrame,
        purchases: DataFrame,
        periods: DataFrame,
        backfill_from: TimestampLike | None = None,
    ) -> None:
        """Upsert recent facts from the raw tables, update downstream tables and run quality checks."""
        self._update(
            partial(refresh_radius_log, self.radius_log, log, backfill_from),
            partial(refresh_purchases, self.purchases, purchases, backfill_from),
            log,
            periods,
        )

    def replay(self, raw: RawTables, time: TimestampLike) -> None:
        """Replay `refresh` as of ``time``, unless the fact tables have already reached it."""
        if not all(
            is_replayed(table, time) for table in (self.radius_log, self.purchases)
        ):
            self._update(
                partial(
                    refresh_radius_log, self.radius_log, raw.radius_log, replay_at=time
                ),
                partial(
                    refresh_purchases, self.purchases, raw.purchases, replay_at=time
                ),
                filter_loaded_before(raw.radius_log, time),
                raw.hourly_periods,
            )

    def rebuild(self, log: DataFrame, purchases: DataFrame, periods: DataFrame) -> None:
        """Run a full refresh of all five tables from the raw rows, including quality checks.

        When resuming an interrupted rebuild, completed tables are reused if their input is unchanged.
        """
        build_number = self.releases.count + 1
        self._update(
            partial(_build_facts, self.radius_log, log, keyed_events, build_number),
            partial(
                _build_facts, self.purchases, purchases, sifted_purchases, build_number
            ),
            log,
            periods,
        )

    def build(self, raw: RawTables, csv_loaded_at: TimestampLike) -> None:
        """Load the CSV exports, union them with the raw tables, publish staging views and `rebuild`."""
        csv_tables = self._load(
            {table: raw.exports(table) for table in RECORD_SCHEMAS}, csv_loaded_at
        )
        self._stage_and_rebuild(
            {
                name: union_by_name([raw.read(name), df])
                for name, df in csv_tables.items()
            }
        )

    def build_from_csv(
        self, lines: Mapping[str, DataFrame], loaded_at: TimestampLike
    ) -> None:
        """Like `build`, but use only the CSV ``lines`` of each of the three raw tables."""
        self._stage_and_rebuild(self._load(lines, loaded_at))

    def view_summary(self) -> DataFrame:
        """Publish the views and return each one's columns, row count, area count and latest timestamp."""
        self.publish()
        return union_by_name(
            _describe_view(self.spark, table.name) for table in self.tables
        )

    def summary(self) -> DataFrame:
        """Count the rows, distinct areas and rows with a null area id in each stored table."""
        return union_by_name(
            table.read().agg(
                lit(table.name).alias("table_name"),
                count("*").alias("row_count"),
                count_distinct(AREA_ID).alias("area_count"),
                count_if(isnull(AREA_ID)).alias("null_area_rows"),
            )
            for table in self.tables
        )

    def _load(
        self, lines: Mapping[str, DataFrame], loaded_at: TimestampLike
    ) -> dict[str, DataFrame]:
        """Load new, valid files into typed raw tables and record the malformed lines of rejected files."""
        error_tables = {
            name: Table(self.spark, f"{self.folder}/raw_{name}_errors")
            for name in RECORD_SCHEMAS
        }

        def load_table(table: str) -> DataFrame:
            loader = CsvLoader(
                self.spark, f"{self.folder}/raw_{table}", RECORD_SCHEMAS[table]
            )
            df = loader.load(lines[table], error_tables[table])
            return df.withColumn(LOADED_AT, timestamp_literal(loaded_at)).select(
                RAW_TABLE_SCHEMAS[table].names
            )

        loaded_dfs = run_concurrently(
            self.spark, *[partial(load_table, table) for table in RECORD_SCHEMAS]
        )
        self.csv_errors.replace(
            union_by_name(
                error_tables[name].read().select(lit(name).alias("source_table"), "*")
                for name in RECORD_SCHEMAS
            )
        )
        return dict(zip(RECORD_SCHEMAS, loaded_dfs))

    def _stage_and_rebuild(self, sources: dict[str, DataFrame]) -> None:
        sources = sources | {
            "hourly_periods": _filter_clock_hours(sources["hourly_periods"])
        }
        for table, df in sources.items():
            df.createOrReplaceTempView(f"raw_{table}")
            publish_view(self.spark, table, f"raw_{table}")
        self.rebuild(
            sources["radius_log"], sources["purchases"], sources["hourly_periods"]
        )

    def _update(
        self,
        write_log: Callable[[], None],
        write_purchases: Callable[[], None],
        staged_log: DataFrame,
        periods: DataFrame,
    ) -> None:
        def write_radius_tables() -> None:
            write_log()
            self._rebuild_from_log()

        *_, calendar = run_concurrently(
            self.spark,
            write_radius_tables,
            write_purchases,
            partial(Calendar.of, periods),
        )
        mart_inputs = self.radius_log, self.events, self.purchases, calendar
        mart = StoredMart(self.mart, *mart_inputs, original_rows)
        run_concurrently(self.spark, mart.refresh, partial(self._test, staged_log))
        self.releases.release(*self.tables)

    def _rebuild_from_log(self) -> None:
        """Rebuild the timeline and events tables from the same version of the log."""
        input_versions = {"radius_log": self.radius_log.version}
        builders = {self.timeline: original_timeline, self.events: original_events}
        if stale_tables := [
            table for table in builders if table.notes != input_versions
        ]:
            history = build_event_history(self.radius_log.read())
            rebuild_tasks = [
                partial(table.replace, builders[table](history), input_versions)
                for table in stale_tables
            ]
            run_concurrently(self.spark, *rebuild_tasks)

    def _test(self, staged_log: DataFrame) -> None:
        report = build_not_null_report(
            staged_log, self.timeline.read(), self.events.read()
        )
        for check in self.checks.replace(report).read().where("NOT passed").collect():
            logger.warning(
                "%s has %d rows without an area", check.model_name, check.failures
            )


def _filter_clock_hours(periods: DataFrame) -> DataFrame:
    if invalid_count := periods.where(~is_clock_hour()).count():
        logger.warning(
            "left out %d calendar rows that are not whole clock hours", invalid_count
        )
    return periods.where(is_clock_hour()).distinct()


def _describe_view(spark: SparkSession, view_name: str) -> DataFrame:
    df = spark.table(view_name)
    [time_column] = _TIME_COLUMNS.intersection(df.columns)
    return df.agg(
        lit(view_name).alias("table_name"),
        lit(",".join(df.columns)).alias("column_names"),
        count("*").alias("row_count"),
        count_distinct(AREA_ID).alias("area_count"),
        F.max(time_column).alias("latest_time"),
    )


def _build_facts(
    table: Table, source: DataFrame, pick: Callable[[DataFrame], DataFrame], build: int
) -> None:
    checksum = F.sum(F.hash(*source.columns))
    *fingerprint, last_loaded_at = source.agg(
        count("*"), checksum, F.max(LOADED_AT)
    ).first()
    metadata = {
        "build": build,
        "source": fingerprint,
        "loaded_until": str(last_loaded_at or datetime.min),
    }
    if table.notes != metadata:
        table.replace(pick(source).drop(LOADED_AT), metadata)
