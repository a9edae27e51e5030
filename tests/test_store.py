import random
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from reachline.quality.checks import DataQualityError, require_area
from reachline.schemas import AREA_ID
from reachline.session import RETAINED_VERSIONS, PARTITION_DAYS, PENDING_CHANGE_SETS
from reachline.sources.files import Folder
from reachline.sources.merge import SchemaDiff, diff_schemas, replace_part, upsert
from reachline.sources.store import Table
from tests.compare import to_sorted_rows
from tests.tables import at, make_df

SCHEMA = "id string, time timestamp_ntz, amount double"
JANUARY = at("2024-01-10")
FEBRUARY = at("2024-02-10")
MARCH = at("2024-03-10")
STORED_ROWS = [("a", JANUARY, 1.0), ("b", FEBRUARY, 2.0), ("c", None, 3e15)]


@pytest.fixture
def table(spark, configure, tmp_path):
    configure(PARTITION_DAYS, 7)
    return Table(spark, str(tmp_path / "table"), "time").replace(
        make_df(spark, SCHEMA, STORED_ROWS)
    )


def test_reopened_table_reads_latest_version(spark, table):
    for step in range(4):
        table.append(
            make_df(spark, SCHEMA, [(f"new{step}", MARCH, 0.0)]), {"step": step}
        )
    reopened = Table(spark, table.path, "time")
    assert (reopened.version, reopened.notes, reopened.read().count()) == (
        5,
        {"step": 3},
        7,
    )
    assert reopened.latest_time() == MARCH
    assert to_sorted_rows(reopened.read(version=1)) == STORED_ROWS


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="stopped midway"):
        table.replace(
            table.read().withColumn("id", raise_error("stopped midway").cast("string"))
        )
    assert to_sorted_rows(table.read()) == STORED_ROWS


def test_rows_failing_audit_are_not_published(spark, table):
    null_area_df = make_df(
        spark, f"{AREA_ID} string, time timestamp_ntz", [(None, MARCH)]
    )
    with pytest.raises(DataQualityError):
        table.replace(null_area_df, audit=require_area)
    assert to_sorted_rows(table.read()) == STORED_ROWS


def test_create_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create("version", "first")
    with pytest.raises(FileExistsError):
        folder.create("version", "second")
    assert folder.read("version") == "first"


def test_partial_partition_overwrite_raises(table):
    with pytest.raises(ValueError, match="whole partitions"):
        table.replace_days(table.read(), {max(table.days)})


def test_upsert_moves_rows_without_rewriting_other_partitions(spark, table):
    unaffected_files = {uri for uri in table.read().inputFiles() if "2024-02" in uri}
    for _ in range(2):
        upsert(
            table,
            make_df(spark, SCHEMA, [("a", MARCH, None), ("c", MARCH, 4.0)]),
            ["id"],
        )
        assert to_sorted_rows(table.read()) == [
            ("a", MARCH, None),
            STORED_ROWS[1],
            ("c", MARCH, 4.0),
        ]
    assert unaffected_files and unaffected_files < set(table.read().inputFiles())


def test_only_replaced_partitions_are_superseded(spark, configure, table):
    configure(PENDING_CHANGE_SETS, 1)
    upsert(table, make_df(spark, SCHEMA, [("a", JANUARY, 9.0)]), ["id"])
    [folder] = table.superseded_folders(keep_versions=1)
    assert folder.endswith("2024-01-08")
    assert not [uri for uri in table.read().inputFiles() if folder in uri]
    assert table.superseded_folders(keep_versions=2) == []


def test_upsert_keeps_existing_row_with_higher_precedence(spark, table):
    batch = make_df(spark, SCHEMA, [("a", MARCH, 0.5), ("b", MARCH, 2.5)])
    upsert(table, batch, ["id"], precedence=["amount"])
    assert to_sorted_rows(table.read()) == [
        STORED_ROWS[0],
        ("b", MARCH, 2.5),
        STORED_ROWS[2],
    ]


def test_table_keeps_partition_granularity_after_config_change(spark, configure, table):
    configure(PARTITION_DAYS, 1)
    same_week_row = ("d", at("2024-01-11"), 0.0)
    upsert(table, make_df(spark, SCHEMA, [same_week_row]), ["id"])
    assert to_sorted_rows(table.read()) == [*STORED_ROWS, same_week_row]


def test_upsert_supports_schema_evolution(spark, table):
    new_schema = "id string, amount decimal(12,2), note string, time timestamp_ntz"
    batch = make_df(spark, new_schema, [("b", None, "new", MARCH)])
    assert diff_schemas(table.schema, batch.schema) == SchemaDiff(
        ["note"], [], ["amount"]
    )
    upsert(table, batch, ["id"])
    assert to_sorted_rows(table.read()) == [
        ("a", Decimal("1.00"), None, JANUARY),
        ("b", None, "new", MARCH),
        ("c", None, None, None),
    ]


def test_replace_part_reports_changes_and_is_idempotent(spark, table):
    def read_all_except_b(target):
        return target.read().where("id != 'b'")

    replacement_df = make_df(spark, SCHEMA, [("c", MARCH, 3.0), ("d", None, None)])
    changes = replace_part(table, read_all_except_b, replacement_df, ["id"])
    assert to_sorted_rows(
        changes.selectExpr("id", "old IS NULL AS added", "new IS NULL AS removed")
    ) == [
        ("a", False, True),
        ("c", False, False),
        ("d", True, False),
    ]
    assert to_sorted_rows(table.read()) == [
        STORED_ROWS[1],
        ("c", MARCH, 3.0),
        ("d", None, None),
    ]
    assert replace_part(table, read_all_except_b, replacement_df, ["id"]).isEmpty()
    assert table.version == 2


def test_change_sets_are_compacted_and_expired_files_removed(spark, configure, table):
    configure(PENDING_CHANGE_SETS, 3)
    configure(RETAINED_VERSIONS, 2)
    rng = random.Random(0)
    snapshots = [{row[0]: row for row in STORED_ROWS}]
    for step in range(8):
        times = rng.choices([JANUARY, FEBRUARY, MARCH, None], k=2)
        batch = [
            (key, time, float(step)) for key, time in zip(rng.sample("abc", 2), times)
        ]
        upsert(table, make_df(spark, SCHEMA, batch), ["id"])
        snapshots.append(snapshots[-1] | {row[0]: row for row in batch})
        assert to_sorted_rows(table.read()) == sorted(snapshots[-1].values())
        assert table.latest_time() == max(
            (t for _, t, _ in snapshots[-1].values() if t), default=None
        )
    before, after = (
        set(snapshot.values()) for snapshot in (snapshots[-3], snapshots[-1])
    )
    expected_changes = {(*row, 1 if row in after else -1) for row in before ^ after}
    assert (
        set(to_sorted_rows(table.changes_since(table.version - 2))) == expected_changes
    )
    assert table.changes_since(1) is None
    assert not [
        f for f in table.superseded_folders(keep_versions=3) if Path(f).exists()
    ]


def test_files_from_previous_run_are_not_removed(spark, configure, table):
    configure(RETAINED_VERSIONS, 0)
    Table(spark, table.path, "time").replace(make_df(spark, SCHEMA, []))
    assert to_sorted_rows(table.read(version=1)) == STORED_ROWS


def test_appended_folders_are_compacted(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for n in range(17):
        table.append(spark.range(n, n + 1, numPartitions=1))
    assert to_sorted_rows(table.read()) == [(n,) for n in range(17)]
    assert len({Path(uri).parent for uri in table.read().inputFiles()}) == 3
