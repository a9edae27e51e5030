"""SCD Type 2 purchase history: every version and its validity interval, which upserts would overwrite."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from reachline.functions.clock import TimestampLike, timestamp_literal
from reachline.operators.history import (
    History,
    next_non_null,
    previous_non_null,
    running_total,
)
from reachline.operators.relational import greatest_per_key, union_by_name
from reachline.operators.repeats import split_duplicate_candidates
from reachline.plans.facts import PURCHASE_KEY
from reachline.plans.refresh import Arrivals, is_replayed
from reachline.schemas import LOADED_AT, PURCHASE_SCHEMA, PURCHASE_ID
from reachline.session import materialize, temporary_results
from reachline.sources.merge import replace_part, split_batch_by_key_overlap
from reachline.sources.raw import filter_loaded_before
from reachline.sources.store import CODEC, Table

VALID_FROM, VALID_TO = "valid_from", "valid_to"

_VERSION_KEY = (PURCHASE_ID, VALID_FROM)
_STATE_COLUMNS = [name for name in PURCHASE_SCHEMA.names if name != PURCHASE_ID]


def purchase_versions(purchases: DataFrame) -> DataFrame:
    """Return a numbered version for each load that changed a purchase, including reverts.

    Duplicates within a load resolve to the greatest row. Rows with a null id are dropped.
    """
    states = purchases.dropna(subset=[PURCHASE_ID]).withColumnRenamed(
        LOADED_AT, VALID_FROM
    )
    deduplicated = greatest_per_key(states, _VERSION_KEY, _STATE_COLUMNS)
    state_sql = f"struct({', '.join(_STATE_COLUMNS)})"
    return (
        History.of(deduplicated, PURCHASE_KEY, [VALID_FROM], sized_by=[states])
        .scan(earlier=previous_non_null(state_sql))
        .where(f"earlier IS DISTINCT FROM {state_sql}")
        .scan(version_number=running_total("1"), valid_to=next_non_null(VALID_FROM))
        .rows.select(
            PURCHASE_ID, "version_number", VALID_FROM, VALID_TO, *_STATE_COLUMNS
        )
    )


def get_purchases_as_of(versions: DataFrame, time: TimestampLike) -> DataFrame:
    """Return a point-in-time snapshot of the purchases as known at ``time``."""
    is_superseded = coalesce(col(VALID_TO) <= timestamp_literal(time), lit(False))
    return versions.where(
        (col(VALID_FROM) <= timestamp_literal(time)) & ~is_superseded
    ).select(PURCHASE_SCHEMA.names)


def refresh_versions(
    table: Table, purchases: DataFrame, replay_at: TimestampLike | None = None
) -> None:
    """Close the stored versions superseded by new loads and insert the new versions.

    Stored versions represent all earlier loads, so only the new loads and the stored versions of
    the affected purchases are shuffled. In a large load, purchases that occur only once skip the
    shuffle. If ``replay_at`` is set, replay the refresh as of that time, unless the table has
    already reached it.
    """
    metadata = dict(table.notes)
    if replay_at is not None:
        if is_replayed(table, replay_at):
            return
        purchases, metadata["replayed_until"] = filter_loaded_before(
            purchases, replay_at
        ), str(replay_at)
    arrivals = Arrivals.of(table, purchases)
    metadata |= arrivals.notes
    valid_purchases = purchases.dropna(subset=[PURCHASE_ID])
    if not table.version:
        unique_rows, duplicate_candidates = split_duplicate_candidates(
            valid_purchases, PURCHASE_KEY
        )
        table.replace(
            union_by_name(
                [
                    purchase_versions(duplicate_candidates),
                    _build_single_row_versions(unique_rows),
                ]
            ),
            metadata,
        )
        return
    with temporary_results(table.spark):
        batch = materialize(
            valid_purchases.where(col(LOADED_AT) >= timestamp_literal(arrivals.since)),
            CODEC,
        )
        unique_rows, duplicate_candidates, stored_candidates = (
            split_batch_by_key_overlap(table, batch, PURCHASE_KEY)
        )
        stored_versions = materialize(
            stored_candidates.join(duplicate_candidates, PURCHASE_ID, "semi")
        )
        prior_loads = stored_versions.select(
            *PURCHASE_SCHEMA.names, col(VALID_FROM).alias(LOADED_AT)
        )
        updated_versions = purchase_versions(
            union_by_name(
                [
                    filter_loaded_before(prior_loads, arrivals.since),
                    duplicate_candidates,
                ]
            )
        )
        replace_part(
            table,
            lambda _: stored_versions,
            updated_versions,
            _VERSION_KEY,
            metadata,
            _build_single_row_versions(unique_rows),
        )


def _build_single_row_versions(purchases: DataFrame) -> DataFrame:
    """Compute `purchase_versions` without a shuffle for purchases that have exactly one row."""
    return purchases.select(
        PURCHASE_ID,
        lit(1).cast("long").alias("version_number"),
        col(LOADED_AT).alias(VALID_FROM),
        timestamp_literal(None).alias(VALID_TO),
        *_STATE_COLUMNS,
    )
