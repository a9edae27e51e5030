from reachline.session import BROADCAST_BYTES
from reachline.sources.merge import replace_part
from reachline.sources.store import Table
from tests.compare import to_sorted_rows
from tests.spies import get_query_plan
from tests.tables import at, make_df


def test_pending_changes_are_read_without_shuffle(spark, configure, tmp_path):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    table = Table(spark, str(tmp_path), "time")
    january = at("2024-01-01")
    february = at("2024-02-01")
    snapshots = [
        [("back", january), ("kept", january), ("moved", january)],
        [
            ("brief", february),
            ("kept", january),
            ("moved", february),
            ("new", february),
        ],
        [("back", january), ("kept", january), ("moved", None), ("new", february)],
    ]
    for rows in snapshots:
        replace_part(
            table,
            Table.read,
            make_df(spark, "id string, time timestamp_ntz", rows),
            ["id"],
        )
        assert to_sorted_rows(table.read()) == rows
    assert "hashpartitioning" not in get_query_plan(table.read())

    configure(BROADCAST_BYTES, 10)
    assert "Broadcast" not in get_query_plan(table.read())
    assert to_sorted_rows(table.read()) == snapshots[-1]
