from reachline.schemas import AMOUNT, PURCHASE_ID, TIME_RECEIVED
from reachline.sources.merge import split_batch_by_key_overlap, upsert
from reachline.sources.store import Table
from tests.compare import to_sorted_rows
from tests.tables import make_df
from tests.volume.sales import SECOND_BATCH, sales


def test_bulk_upsert_compares_only_overlapping_keys(spark, tmp_path):
    stored_rows = sales(range(300), 1.0, "2024-01-11")
    table = Table(spark, str(tmp_path), TIME_RECEIVED).replace(
        make_df(spark, "purchases", stored_rows)
    )
    batch = make_df(
        spark,
        "purchases",
        [stored_rows[0], *sales([1], 0.5, "2024-01-13"), *SECOND_BATCH],
    )
    assert [
        df.count() for df in split_batch_by_key_overlap(table, batch, [PURCHASE_ID])
    ] == [300, 3, 3]
    for _ in range(2):
        upsert(table, batch, [PURCHASE_ID], precedence=[AMOUNT])
    assert (to_sorted_rows(table.read()), table.version) == (
        sorted(stored_rows[:299] + SECOND_BATCH),
        2,
    )
    assert to_sorted_rows(table.changes_since(1).groupBy("sign").count()) == [
        (-1, 1),
        (1, 301),
    ]
