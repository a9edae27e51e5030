"""Versioned Parquet tables with atomic commits.

Plain Parquet cannot be overwritten while it is read, and an interrupted overwrite loses data. Each
write therefore goes to a new folder and is committed by a small numbered manifest that lists each
partition's folders. Nothing is overwritten. A table supports only one writer at a time.

To avoid rewriting partitions for a few changed rows, changes are stored as a *change set*. Change
sets are merged on read until enough have accumulated to trigger compaction. They also drive
incremental updates of downstream tables.

Days are day ticks (see `reachline.functions.clock`); rows without a timestamp use day `UNDATED`.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, StructType

from reachline.functions.clock import DAY, day_tick_to_date, is_in_ticks, to_tick
from reachline.operators.relational import union_by_name
from reachline.session import (
    BROADCAST_BYTES,
    RETAINED_VERSIONS,
    PARTITION_DAYS,
    PENDING_CHANGE_SETS,
    new_scratch_path,
)
from reachline.sources.files import Folder

UNDATED = -1
SIGN = "sign"
# Hexadecimal IDs make up most of the data, and the default codec cannot compress them.
CODEC = "zstd"

_PARTITION_COLUMN = "first_day"
_UNDATED_PARTITION = "undated"
# Number of appended folders in a tier that are compacted into one folder of the next tier.
_FOLDERS_PER_TIER = 8
# Tune Parquet Bloom filters to stay selective when thousands of IDs are looked up at once.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#{}": True,
    "parquet.bloom.filter.fpp#{}": 1e-6,
    "parquet.bloom.filter.candidates.number#{}": 11,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.max.bytes": 2 << 20,
    "parquet.block.row.count.limit": 300_000,
}

TableMetadata = dict[str, Any]


class SchemaMismatchError(ValueError):
    """Raised when the rows being written do not match the table's schema."""


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    partition_days: int = 1
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: TableMetadata = field(default_factory=dict)
    keys: list[str] = field(default_factory=list)
    # Change sets awaiting compaction, mapped to the partitions they affect.
    pending: dict[str, list[str]] = field(default_factory=dict)
    # Change sets applied since the previous version; None if this version was written directly.
    changes: list[str] | None = None
    # For each pending change set, the size of the keys whose stored rows it updates or deletes.
    replaced_bytes: dict[str, int] = field(default_factory=dict)

    @property
    def partitions(self) -> set[str]:
        return set(self.folders).union(*self.pending.values())

    @property
    def used_folders(self) -> set[str]:
        return {*self.pending, *(self.changes or ())}.union(*self.folders.values())

    def partitions_of(self, days: Iterable[int]) -> set[str]:
        return {
            (
                _UNDATED_PARTITION
                if day == UNDATED
                else str(date.fromordinal(day - day % self.partition_days + 1))
            )
            for day in days
        }

    def days_of(self, partitions: Iterable[str]) -> set[int]:
        days = set()
        for partition in partitions:
            if partition == _UNDATED_PARTITION:
                days.add(UNDATED)
            else:
                first_day = date.fromisoformat(partition).toordinal() - 1
                days.update(range(first_day, first_day + self.partition_days))
        return days


class Table:
    """A versioned table, partitioned by the day of ``time_column`` if given.

    Files have a Bloom filter on ``id_column``, so that ID lookups can skip non-matching files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time_column: str | None = None,
        id_column: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.name = path.rsplit("/", 1)[-1]
        self.time_column = time_column
        self.id_column = id_column
        self._folder = Folder(spark, path)
        self._known = _Version()
        # Folders written by this instance, mapped to the last version that referenced them.
        self._written: dict[str, int] = {}

    @property
    def version(self) -> int:
        """The latest committed version number; 0 if the table does not exist yet."""
        return self._latest().number

    @property
    def notes(self) -> TableMetadata:
        """Metadata recorded with the latest commit, such as the inputs it was built from."""
        return self._latest().notes

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._latest().schema)

    @property
    def days(self) -> set[int]:
        """All days covered by partitions that may contain rows."""
        snapshot = self._latest()
        return snapshot.days_of(snapshot.partitions)

    def read(
        self, days: Collection[int] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the latest or a given version, optionally filtered to ``days``."""
        snapshot = self._latest() if version is None else self._load(version)
        if snapshot.schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        partitions = (
            snapshot.partitions if days is None else snapshot.partitions_of(days)
        )
        df = self._rows(snapshot, partitions)
        if days is None or snapshot.days_of(partitions) == set(days):
            return df
        return df.where(is_in_ticks(self._day(), days))

    def read_from(self, start_day: float) -> DataFrame:
        """Read the rows on or after ``start_day``, plus those without a timestamp.

        Unlike a filter, this skips older files: Spark has no Parquet pushdown for TIMESTAMP_NTZ.
        """
        return self.read(
            {day for day in self.days if day >= start_day or day == UNDATED}
        )

    def changes_since(self, version: int) -> DataFrame | None:
        """Return rows inserted (``sign`` 1) or deleted (-1) since a version; None if unavailable."""
        snapshot = self._latest()
        if snapshot.number - version > RETAINED_VERSIONS.get(self.spark):
            return None
        version_changes = [
            self._load(number).changes
            for number in range(version + 1, snapshot.number + 1)
        ]
        if None in version_changes:
            return None
        changes_df = self._change_sets(
            snapshot, [folder for folders in version_changes for folder in folders]
        )
        signed_df = union_by_name(
            changes_df.select(*snapshot.keys, inline(side), lit(sign).alias(SIGN))
            for side, sign in (("old", -1), ("new", 1))
        )
        if len(version_changes) > 1:
            signed_df = signed_df.groupBy(*self.schema.names).agg(
                F.sum(SIGN).alias(SIGN)
            )
        return signed_df.where(col(SIGN) != 0).select(*self.schema.names, SIGN)

    def latest_time(self) -> datetime | None:
        """Return the table's high-water mark, read from its latest non-empty partition only."""
        snapshot = self._latest()
        for partition in sorted(
            snapshot.partitions - {_UNDATED_PARTITION}, reverse=True
        ):
            if (
                max_time := self._rows(snapshot, {partition})
                .agg(F.max(self.time_column))
                .first()[0]
            ):
                return max_time
        return None

    def days_around(self, df: DataFrame) -> set[int]:
        """Return all days covered by the partitions that ``df`` would be written to."""
        days = df.select(self._day()).distinct().collect()
        return self.whole_partitions(day for (day,) in days)

    def whole_partitions(self, days: Iterable[int]) -> set[int]:
        """Expand ``days`` to include every day in their partitions."""
        snapshot = self._latest()
        return snapshot.days_of(snapshot.partitions_of(days))

    def superseded_folders(self, keep_versions: int) -> list[str]:
        """List folders unused by the last ``keep_versions`` versions, for retention cleanup."""
        versions = range(1, self.version + 1)
        version_folders = [self._load(number).used_folders for number in versions]
        superseded = (
            set()
            .union(*version_folders[:-keep_versions])
            .difference(*version_folders[-keep_versions:])
        )
        return [f"{self.path}/{folder}" for folder in sorted(superseded)]

    def replace(
        self,
        df: DataFrame,
        notes: TableMetadata | None = None,
        audit: Callable[[DataFrame], None] | None = None,
        arranged: bool = False,
    ) -> Table:
        """Overwrite the table. ``audit`` gets the written rows and can raise to abort the commit.

        Set ``arranged`` to skip the shuffle when each day is already clustered in a few tasks.
        """
        partition_days = PARTITION_DAYS.get(self.spark)
        folders = self._write(df, partition_days, arranged=arranged)
        if audit is not None:
            audit(self._scan(df.schema, [folder for (folder,) in folders.values()]))
        return self._publish(
            _Version(0, df.schema.jsonValue(), partition_days, folders), notes
        )

    def replace_days(
        self,
        df: DataFrame,
        days: Collection[int],
        notes: TableMetadata | None = None,
        arranged: bool = False,
    ) -> Table:
        """In one step, drop ``days``, which must make up whole partitions, and add ``rows``."""
        snapshot = self._latest()
        if snapshot.schema is None:
            return self.replace(df, notes)
        if not self.has_layout(df.schema):
            raise SchemaMismatchError(
                f"{self.path} holds {self.schema}, not {df.schema}"
            )
        dropped_partitions = snapshot.partitions_of(days)
        if snapshot.days_of(dropped_partitions) != set(days):
            raise ValueError(
                f"the days to replace in {self.path} are not whole partitions"
            )
        snapshot = self._folded(snapshot)
        folders = {
            p: paths
            for p, paths in snapshot.folders.items()
            if p not in dropped_partitions
        }
        for partition, new_folders in self._write(
            df, snapshot.partition_days, arranged=arranged
        ).items():
            folders[partition] = self._merged(
                snapshot, folders.get(partition, []) + new_folders
            )
        return self._publish(replace(snapshot, folders=folders, changes=None), notes)

    def amend(
        self, changes_df: DataFrame, keys: Sequence[str], notes: TableMetadata | None
    ) -> DataFrame:
        """Commit and return a change set with all ``old`` and ``new`` rows for each changed key.

        Both are arrays of structs of the non-key columns. An empty change set leaves no data files.
        """
        snapshot = self._latest()
        folder = f"changes/{uuid.uuid4().hex}"
        if snapshot.keys != list(keys):
            snapshot = replace(self._folded(snapshot), keys=list(keys))
        versioned_df = changes_df.withColumn("version", lit(snapshot.number + 1))
        versioned_df.write.parquet(f"{self.path}/{folder}", compression=CODEC)
        stored_df = self._change_sets(snapshot, [folder])
        key_bytes = octet_length(to_json(struct(*keys)))
        exploded_df = union_by_name(
            stored_df.select(*keys, inline(side), size.alias("_bytes"))
            for side, size in (("old", key_bytes), ("new", lit(0)))
        ).withColumn("_day", self._day())
        bytes_by_day = dict(exploded_df.groupBy("_day").agg(F.sum("_bytes")).collect())
        changed_partitions = snapshot.partitions_of(bytes_by_day)
        if not changed_partitions:
            self._folder.remove(folder)
            if (notes or {}) != snapshot.notes:
                self._publish(replace(snapshot, changes=[]), notes)
            return self._change_sets(snapshot, [])
        self._written[folder] = snapshot.number
        new_snapshot = replace(
            snapshot,
            pending=snapshot.pending | {folder: sorted(changed_partitions)},
            changes=[folder],
            replaced_bytes=snapshot.replaced_bytes
            | {folder: sum(bytes_by_day.values())},
        )
        should_compact = len(new_snapshot.pending) >= PENDING_CHANGE_SETS.get(
            self.spark
        )
        self._publish(
            self._folded(new_snapshot) if should_compact else new_snapshot, notes
        )
        return stored_df

    def append(self, df: DataFrame, notes: TableMetadata | None = None) -> Table:
        """Append rows to the table, creating it if necessary."""
        return self.replace_days(df, (), notes)

    def has_layout(self, schema: StructType) -> bool:
        """Return whether the table's column names, order and types match ``schema``."""
        return self.schema.simpleString() == schema.simpleString()

    def _day(self) -> Column:
        if self.time_column is None:
            return lit(UNDATED)
        return coalesce(to_tick(self.time_column, DAY), lit(UNDATED))

    def _scan(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{f}" for f in folders]
        )

    def _change_sets(self, snapshot: _Version, folders: Iterable[str]) -> DataFrame:
        table_schema = StructType.fromJson(snapshot.schema)
        array_type = ArrayType(
            StructType(
                [column for column in table_schema if column.name not in snapshot.keys]
            )
        )
        schema = StructType([table_schema[key] for key in snapshot.keys])
        return self._scan(
            schema.add("old", array_type)
            .add("new", array_type)
            .add("version", "integer"),
            folders,
        )

    def _rows(self, snapshot: _Version, partitions: set[str]) -> DataFrame:
        """Read the given partitions and apply their pending change sets (merge-on-read)."""
        schema = StructType.fromJson(snapshot.schema)

        def read_base(selected: set[str]) -> DataFrame:
            return self._scan(
                schema,
                [f for p in sorted(selected) for f in snapshot.folders.get(p, [])],
            )

        pending_folders = [
            folder
            for folder, affected in snapshot.pending.items()
            if partitions & {*affected}
        ]
        if not pending_folders:
            return read_base(partitions)
        changed_partitions = partitions & set().union(*snapshot.pending.values())
        changes_df = self._change_sets(snapshot, pending_folders)
        added_df = changes_df.select(
            *snapshot.keys, inline("new"), col("version").alias("_added_in")
        )
        day_filter = is_in_ticks(self._day(), snapshot.days_of(changed_partitions))
        df = union_by_name(
            [
                read_base(changed_partitions).withColumn("_added_in", lit(0)),
                added_df.where(day_filter),
            ]
        )
        # Inserts supersede no rows. Other keys are usually few, so a broadcast avoids a shuffle.
        replaced_keys_df = changes_df.where(F.size("old") > 0).select(
            *snapshot.keys, "version"
        )
        key_bytes = sum(
            snapshot.replaced_bytes.get(folder, math.inf) for folder in pending_folders
        )
        if key_bytes <= BROADCAST_BYTES.get(self.spark):
            replaced_keys_df = broadcast(replaced_keys_df)
        join_conditions = [
            col(f"own.{key}") == col(f"later.{key}") for key in snapshot.keys
        ]
        join_conditions.append(col("own._added_in") < col("later.version"))
        current_df = df.alias("own").join(
            replaced_keys_df.alias("later"), join_conditions, "anti"
        )
        return union_by_name(
            [read_base(partitions - changed_partitions), current_df.drop("_added_in")]
        )

    def _folded(self, snapshot: _Version) -> _Version:
        """Compact pending change sets into their partitions and return the resulting snapshot."""
        changed_partitions = set().union(*snapshot.pending.values())
        if not changed_partitions:
            return snapshot
        rewritten = self._write(
            self._rows(snapshot, changed_partitions), snapshot.partition_days
        )
        unchanged = {
            p: folders
            for p, folders in snapshot.folders.items()
            if p not in changed_partitions
        }
        return replace(
            snapshot, folders=unchanged | rewritten, pending={}, replaced_bytes={}
        )

    def _merged(self, snapshot: _Version, folders: list[str]) -> list[str]:
        """Compact a partition by tier so its folder count grows logarithmically with appends."""
        tier = 0
        while (
            sum(folder.startswith(f"data/{tier}-") for folder in folders)
            >= _FOLDERS_PER_TIER
        ):
            tier += 1
            df = self._scan(
                StructType.fromJson(snapshot.schema), folders[-_FOLDERS_PER_TIER:]
            )
            compacted = self._write(df, snapshot.partition_days, tier).values()
            folders = folders[:-_FOLDERS_PER_TIER] + [folder for (folder,) in compacted]
        return folders

    def _write(
        self, df: DataFrame, partition_days: int, tier: int = 0, arranged: bool = False
    ) -> dict[str, list[str]]:
        folder = f"data/{tier}-{uuid.uuid4().hex}"
        bloom_options = {
            k.format(self.id_column): v
            for k, v in _BLOOM_FILTER_OPTIONS.items()
            if self.id_column
        }
        if self.time_column is None:
            df.write.options(**bloom_options).parquet(
                f"{self.path}/{folder}", compression=CODEC
            )
            written_folders = {_UNDATED_PARTITION: [folder]}
        else:
            first_day = day_tick_to_date(
                to_tick(self.time_column, DAY * partition_days) * partition_days
            )
            partition = coalesce(first_day.cast("string"), lit(_UNDATED_PARTITION))
            output_df = df.withColumn(_PARTITION_COLUMN, partition)
            # Rebalancing merges small partitions into one task and splits large ones over several.
            output_df = (
                output_df
                if arranged
                else output_df.hint("rebalance", _PARTITION_COLUMN)
            )
            writer = output_df.write.options(**bloom_options).partitionBy(
                _PARTITION_COLUMN
            )
            writer.parquet(f"{self.path}/{folder}", compression=CODEC)
            folder_names = self._folder.names(f"{folder}/{_PARTITION_COLUMN}=*")
            written_folders = {
                name.split("=")[1]: [f"{folder}/{name}"] for name in folder_names
            }
        self._written |= {
            path: self._known.number for (path,) in written_folders.values()
        }
        return written_folders

    def _publish(self, snapshot: _Version, notes: TableMetadata | None) -> Table:
        snapshot = replace(snapshot, number=self.version + 1, notes=notes or {})
        self._folder.create(
            _get_version_path(snapshot.number), json.dumps(asdict(snapshot))
        )
        self._known = snapshot
        used_folders = snapshot.used_folders
        oldest_retained = snapshot.number - RETAINED_VERSIONS.get(self.spark)
        for folder, last_referenced in list(self._written.items()):
            if folder in used_folders:
                self._written[folder] = snapshot.number
            elif last_referenced < oldest_retained:
                self._folder.remove(folder)
                del self._written[folder]
        return self

    def _latest(self) -> _Version:
        self._known = self._load(
            self._folder.last_number(_get_version_path, self._known.number)
        )
        return self._known

    def _load(self, number: int) -> _Version:
        if number == self._known.number:
            return self._known
        if number == 0:
            return _Version()
        return _Version(**json.loads(self._folder.read(_get_version_path(number))))


def _get_version_path(number: int) -> str:
    return f"versions/{number:010d}.json"


def get_output_table(
    spark: SparkSession, out_dir: str | None, name: str, time_column: str | None = None
) -> Table:
    """Return the table ``name`` in ``out_dir``, defaulting to a new scratch folder."""
    return Table(spark, f"{out_dir or new_scratch_path(spark)}/{name}", time_column)
