"""Deduplicate the raw tables to one row per radius event and one row per purchase."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, struct, when

from reachline.functions.keys import normalize_id, surrogate_key
from reachline.operators.relational import greatest_per_key, union_by_name
from reachline.operators.repeats import split_duplicate_candidates
from reachline.schemas import (
    AREA_ID,
    EVENT_ID,
    EVENT_TIME,
    LOADED_AT,
    PURCHASE_SCHEMA,
    PURCHASE_ID,
    RADIUS,
    RADIUS_EVENT_SCHEMA,
)
from reachline.sources.merge import conform_to_schema

# Event time comes first: Spark sorts much faster when the leading column has high cardinality.
EVENT_KEY = (EVENT_TIME, AREA_ID)
PURCHASE_KEY = (PURCHASE_ID,)


def get_precedence_columns(rows: DataFrame, key: tuple[str, ...]) -> list[str]:
    """Return the columns that rank a key's versions: load time, then the others as tiebreakers."""
    return [
        LOADED_AT,
        *[name for name in rows.columns if name not in (*key, EVENT_ID, LOADED_AT)],
    ]


def get_latest_events(log: DataFrame) -> DataFrame:
    """Drop rows with null event fields and return the latest version per area and event time."""
    valid_events = log.where(
        " AND ".join(f"{name} IS NOT NULL" for name in RADIUS_EVENT_SCHEMA.names)
    )
    return greatest_per_key(
        valid_events, EVENT_KEY, get_precedence_columns(log, EVENT_KEY)
    )


def keyed_events(log: DataFrame) -> DataFrame:
    """Return `get_latest_events` with the event's surrogate key as the first column."""
    return get_latest_events(log).select(
        surrogate_key(AREA_ID, EVENT_TIME).alias(EVENT_ID), "*"
    )


def get_latest_purchases(purchases: DataFrame) -> DataFrame:
    """Return the latest version of each purchase with a non-null id."""
    valid_purchases = purchases.where(f"{PURCHASE_ID} IS NOT NULL")
    return greatest_per_key(
        valid_purchases, PURCHASE_KEY, get_precedence_columns(purchases, PURCHASE_KEY)
    )


def sifted_purchases(purchases: DataFrame) -> DataFrame:
    """Like `get_latest_purchases`, but use extra passes to shuffle only potential duplicates."""
    unique, candidates = split_duplicate_candidates(
        purchases.dropna(subset=[PURCHASE_ID]), PURCHASE_KEY
    )
    return union_by_name([unique, get_latest_purchases(candidates)])


def consolidate_events(oms_log: DataFrame, app_log: DataFrame) -> DataFrame:
    """Merge order system ('oms') and app events, with normalized area ids and radii in metres.

    If an event exists in both sources, the order system takes precedence and ``has_conflict``
    flags whether the radii differ.
    """
    app_log_metres = app_log.withColumn(
        RADIUS, (col("delivery_radius_km") * 1000).cast("long")
    )
    all_events = union_by_name(
        log.select(*RADIUS_EVENT_SCHEMA.names, LOADED_AT, lit(system).alias("system"))
        for system, log in (("oms", oms_log), ("app", app_log_metres))
    )

    def get_latest_radius(system: str) -> Column:
        version = when(col("system") == system, struct(LOADED_AT, RADIUS))
        return F.max(version)[RADIUS].alias(system)

    latest_radii = (
        all_events.withColumn(AREA_ID, normalize_id(AREA_ID))
        .dropna(subset=RADIUS_EVENT_SCHEMA.names)
        .groupBy(*EVENT_KEY)
        .agg(get_latest_radius("oms"), get_latest_radius("app"))
    )
    return latest_radii.select(
        surrogate_key(AREA_ID, EVENT_TIME).alias(EVENT_ID),
        AREA_ID,
        coalesce("oms", "app").alias(RADIUS),
        EVENT_TIME,
        _source_system(),
        expr("(oms != app) IS TRUE").alias("has_conflict"),
    )


def consolidated_purchases(
    oms_purchases: DataFrame, app_purchases: DataFrame
) -> DataFrame:
    """Merge order system ('oms') and app purchases using the order system's schema.

    If a purchase exists in both sources, the entire row comes from the order system.
    """
    oms, app = (
        conform_to_schema(get_latest_purchases(df), PURCHASE_SCHEMA).select(
            PURCHASE_ID, struct("*").alias(system)
        )
        for system, df in (("oms", oms_purchases), ("app", app_purchases))
    )
    in_both = (isnotnull("oms") & isnotnull("app")).alias("in_both")
    return (
        oms.join(app, PURCHASE_ID, "full")
        .withColumn("winner", coalesce("oms", "app"))
        .select("winner.*", _source_system(), in_both)
        .withColumn(AREA_ID, normalize_id(AREA_ID))
    )


def _source_system() -> Column:
    return when(isnotnull("oms"), "oms").otherwise("app").alias("source_system")
