"""Key-based merges whose cost scales with the size of the change rather than the table."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    isnull,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from reachline.operators.relational import build_pushdown_filter, union_by_name
from reachline.operators.repeats import DuplicateKeyFilter, should_use_bloom_filter
from reachline.session import materialize, temporary_results
from reachline.sources.store import CODEC, TableMetadata, Table

logger = logging.getLogger(__name__)

_SIDES = ("old", "new")


class SchemaDiff(NamedTuple):
    """Column differences between an incoming batch and the stored table."""

    added: list[str]
    dropped: list[str]
    retyped: list[str]


def diff_schemas(old: StructType, new: StructType) -> SchemaDiff:
    """Compare two schemas by column name."""
    common_columns = [name for name in new.names if name in old.names]
    return SchemaDiff(
        added=[name for name in new.names if name not in common_columns],
        dropped=[name for name in old.names if name not in common_columns],
        retyped=[
            name for name in common_columns if old[name].dataType != new[name].dataType
        ],
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``rows`` to ``schema``, using null for missing columns and failed casts."""
    diff = diff_schemas(rows.schema, schema)
    null_columns = {name: lit(None).cast(schema[name].dataType) for name in diff.added}
    cast_columns = {
        name: col(name).try_cast(schema[name].dataType) for name in diff.retyped
    }
    return rows.withColumns(null_columns | cast_columns).select(*schema.names)


def upsert(
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str] = (),
    notes: TableMetadata | None = None,
) -> None:
    """Upsert a batch with unique, non-null keys into the table. Replaying it writes nothing.

    A batch row replaces the stored row with the same key, in any partition, unless the stored
    row is greater in the ``precedence`` columns. If the schemas differ, the whole table is
    rewritten with the batch's schema.
    """
    if not table.version:
        table.replace(batch_df, notes)
        return
    _evolve_schema(table, batch_df.schema)
    with temporary_results(table.spark):
        inserts_df, remaining_df, candidates_df = split_batch_by_key_overlap(
            table, materialize(batch_df, CODEC), keys
        )
        old_df, new_df = _pack_old_and_new(candidates_df, remaining_df, keys)
        changes_df = new_df.join(old_df, list(keys), "left").where(
            "old IS DISTINCT FROM new"
        )
        if precedence:
            old_precedence, new_precedence = (
                struct(*[f"{side}.{name}" for name in precedence]) for side in _SIDES
            )
            changes_df = changes_df.where(
                isnull("old") | (new_precedence >= old_precedence)
            )
        array_exprs = "if(old IS NULL, array(), array(old)) AS old", "array(new) AS new"
        changes_df = union_by_name(
            [
                changes_df.selectExpr(*keys, *array_exprs),
                _build_insert_changes(inserts_df, keys),
            ]
        )
        table.amend(changes_df, keys, notes)


def replace_part(
    table: Table,
    part: Callable[[Table], DataFrame],
    rows: DataFrame,
    keys: Sequence[str],
    notes: TableMetadata | None = None,
    fresh: DataFrame | None = None,
) -> DataFrame:
    """Replace the stored rows selected by ``part`` with ``rows`` and return the changes.

    ``part`` must select either all rows for a key or none, and is not called if the table is new.
    The result has the ``keys`` plus ``old`` and ``new`` structs with the non-key columns of each
    key's first row. A struct is null if the key is absent on that side.

    ``fresh`` rows are inserted without comparison, so their keys must be globally unique.
    """
    insert_dfs = [] if fresh is None else [fresh.select(*rows.columns)]
    if table.version:
        _evolve_schema(table, rows.schema)
        insert_changes = [_build_insert_changes(df, keys) for df in insert_dfs]
        changes_df = table.amend(
            union_by_name([_diff_by_key(part(table), rows, keys), *insert_changes]),
            keys,
            notes,
        )
    else:
        stored_df = table.replace(union_by_name([rows, *insert_dfs]), notes).read()
        changes_df = _diff_by_key(stored_df.where("false"), stored_df, keys)
    return changes_df.select(*keys, *[get(side, 0).alias(side) for side in _SIDES])


def _evolve_schema(table: Table, schema: StructType) -> None:
    if not table.has_layout(schema):
        logger.info(
            "%s changes layout: %s", table.path, diff_schemas(table.schema, schema)
        )
        table.replace(conform_to_schema(table.read(), schema), table.notes)


def split_batch_by_key_overlap(
    table: Table, batch_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split off the rows of a large batch that have new, unique keys and need no comparison.

    Returns those rows, the rest of the batch, and a superset of the matching stored rows.
    """
    if not should_use_bloom_filter(batch_df):
        return (
            batch_df.where("false"),
            batch_df,
            find_stored_matches(table, batch_df, keys),
        )
    stored_df = table.read(
        table.days_around(batch_df) if table.time_column in keys else None
    )
    duplicate_filter = DuplicateKeyFilter([batch_df, stored_df], keys)
    _, candidates_df = duplicate_filter.split(stored_df)
    return *duplicate_filter.split(batch_df), candidates_df


def find_stored_matches(
    table: Table, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose keys appear in the batch, scanning as little as possible."""
    if table.time_column in keys:
        candidates_df = table.read(table.days_around(batch_df))
    elif (
        table.id_column
        and (id_filter := build_pushdown_filter(batch_df.select(table.id_column)))
        is not None
    ):
        candidates_df = table.read().where(id_filter)
    elif table.time_column:
        # The scan that finds matching partitions reads only the key and time columns.
        candidates_df = table.read(
            table.days_around(table.read().join(batch_df, list(keys), "semi"))
        )
    else:
        candidates_df = table.read()
    return candidates_df.join(batch_df, list(keys), "semi")


def _pack_old_and_new(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    value_struct = struct(*[name for name in new_df.columns if name not in keys])
    return [
        df.select(*keys, value_struct.alias(side))
        for side, df in zip(_SIDES, (old_df, new_df))
    ]


def _build_insert_changes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    _, new_df = _pack_old_and_new(rows, rows, keys)
    return new_df.selectExpr(*keys, "array_repeat(new, 0) AS old", "array(new) AS new")


def _diff_by_key(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ, with those rows in the ``old`` and ``new`` arrays."""
    aggregations = [sort_array(collect_list(side)).alias(side) for side in _SIDES]
    return (
        union_by_name(_pack_old_and_new(old_df, new_df, keys))
        .groupBy(*keys)
        .agg(*aggregations)
        .where("old != new")
    )
