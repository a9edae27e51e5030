from reachline.catalog import build_sql_query
from reachline.plans import facts, jobs
from tests.compare import assert_tables_equal, to_sorted_rows, run_sql
from tests.spies import rows_reaching


def test_bulk_backfill_ranks_only_subset_of_loaded_rows(spark, awkward_dir, tmp_path):
    with rows_reaching(facts, "greatest_per_key") as ranked_counts:
        result = jobs.backfill_purchases(spark, awkward_dir, str(tmp_path))
    initial_count_query = (
        "SELECT count(purchase_id) FROM purchases WHERE loaded_at < '2024-02-15'"
    )
    [(initial_count,)] = to_sorted_rows(run_sql(awkward_dir, initial_count_query))
    assert ranked_counts[0] < initial_count
    assert_tables_equal(
        result, run_sql(awkward_dir, build_sql_query("backfill_purchases"))
    )
