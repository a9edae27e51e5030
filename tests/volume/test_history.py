from reachline.plans import versions
from reachline.schemas import PURCHASE_ID
from reachline.sources.store import Table
from tests.compare import assert_tables_equal
from tests.spies import rows_reaching
from tests.tables import make_df
from tests.volume.sales import FIRST_BATCH, SECOND_BATCH, sales


def test_only_purchases_with_multiple_rows_are_sorted(spark, tmp_path):
    table = Table(spark, str(tmp_path), versions.VALID_FROM, PURCHASE_ID)
    with rows_reaching(versions, "purchase_versions") as sort_input_counts:
        for rows in (FIRST_BATCH, FIRST_BATCH + SECOND_BATCH):
            versions.refresh_versions(table, make_df(spark, "purchases", rows))
    assert sort_input_counts == [2, 4]
    assert_tables_equal(
        table.read(), versions.purchase_versions(make_df(spark, "purchases", rows))
    )

    out_of_order = make_df(
        spark, "purchases", rows + sales([0, 400, 900], 7.0, "2024-01-11 12:00")
    )
    versions.refresh_versions(table, out_of_order)
    assert_tables_equal(table.read(), versions.purchase_versions(out_of_order))
