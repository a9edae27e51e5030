from reachline.plans import facts
from reachline.streaming.live import LiveTables
from tests.compare import assert_tables_equal
from tests.spies import rows_reaching
from tests.tables import make_df
from tests.volume.sales import FIRST_BATCH, SECOND_BATCH


def test_large_micro_batch_ranks_only_duplicate_purchases(spark, tmp_path):
    live = LiveTables(spark, str(tmp_path))
    with rows_reaching(facts, "greatest_per_key") as ranked_counts:
        for rows in (SECOND_BATCH, FIRST_BATCH):
            live.update_purchases(make_df(spark, "purchases", rows))
    assert ranked_counts == [0, 2]
    expected = facts.get_latest_purchases(
        make_df(spark, "purchases", FIRST_BATCH + SECOND_BATCH)
    )
    assert_tables_equal(live.purchases.read(), expected)
