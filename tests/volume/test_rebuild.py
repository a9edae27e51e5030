import pytest
from reachline.plans import facts
from reachline.session import BROADCAST_BYTES
from tests.compare import assert_tables_equal
from tests.spies import rows_reaching
from tests.tables import at, generate_edge_case_tables, make_df
from tests.volume.sales import FIRST_BATCH


def test_only_purchases_with_multiple_versions_are_ranked(spark):
    with rows_reaching(facts, "greatest_per_key") as ranked_counts:
        assert (
            facts.sifted_purchases(make_df(spark, "purchases", FIRST_BATCH)).count()
            == 300
        )
    assert ranked_counts == [2]


@pytest.mark.parametrize("filter_bytes", [-1, 1 << 20])
def test_prefiltered_deduplication_is_independent_of_filter_size(
    spark, configure, filter_bytes
):
    configure(BROADCAST_BYTES, filter_bytes)
    purchases = make_df(
        spark, "purchases", generate_edge_case_tables(seed=2)["purchases"]
    )
    assert_tables_equal(
        facts.sifted_purchases(purchases), facts.get_latest_purchases(purchases)
    )
