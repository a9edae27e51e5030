"""Check that streaming results match batch results regardless of row order, batching or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reachline.catalog import jobs, build_sql_query
from reachline.plans.revision import Revision
from reachline.schemas import PURCHASE_SCHEMA
from reachline.session import FILES_PER_BATCH
from reachline.streaming.ingest import CsvIngest, LateArrivalRouter
from reachline.streaming.live import LiveTables
from tests.compare import assert_tables_equal, to_sorted_rows, run_sql
from tests.stops import stopping_before
from tests.tables import add_file, at, generate_edge_case_tables, make_df, write_tables

# Maps each job to the last table written in its micro-batches.
FINAL_TABLE_BY_JOB = {
    "stream_radius_log_upsert": "radius_log",
    "stream_purchase_upsert": "purchases",
    "stream_hourly_sales": "hourly_sales",
    "stream_default_radius": "run_timeline",
    "stream_reduction_alerts": "alerts",
    "stream_out_of_radius_purchases": "out_of_radius",
    "stream_hourly_impact": "hourly_impact",
}


def corrupt_parquet_file(path: Path) -> None:
    """Corrupt a Parquet file so that only its statistics and ID columns remain readable."""
    row_groups = pq.read_metadata(path).to_dict()["row_groups"]
    content = bytearray(path.read_bytes())
    for column in (
        column for row_group in row_groups for column in row_group["columns"]
    ):
        if column["physical_type"] != "BYTE_ARRAY":
            offset, size = column["data_page_offset"], 16
            content[offset : offset + size] = b"\xff" * size
    path.write_bytes(content)
    path.with_name(f".{path.name}.crc").unlink()


def test_history_is_recomputed_from_last_finalized_run(spark, tmp_path):
    def make_log(*events):
        return make_df(
            spark, "radius_log", [(a, r, at(t), at(t)) for a, r, t in events]
        )

    live = LiveTables(spark, str(tmp_path))
    widened = ("A", 6000, "2024-01-05 09:00")
    reduced = ("A", 2000, "2024-01-05 10:00")
    live.update_timeline(
        make_log(("A", 5000, "2024-01-01"), widened, reduced, ("B", 1, "2024-01-01"))
    )
    revision = Revision.of(
        live.timeline, make_log(("A", 1000, "2024-01-06"), ("new", 1, "2024-01-07"))
    )
    assert to_sorted_rows(revision.restarts.table) == [
        ("A", at("2024-01-05 09:00"), 5000, True),
        ("new", at("2024-01-07"), None, False),
    ]


def test_alert_is_raised_closed_and_retracted(spark, tmp_path):
    def ingest_and_get_alerts(*events):
        add_file(
            tmp_path,
            "radius_log",
            [(a, r, at(t), at("2024-02-01")) for a, r, t in events],
        )
        return to_sorted_rows(
            jobs()["stream_reduction_alerts"](spark, str(tmp_path), f"{tmp_path}/out")
        )

    start = "2024-01-05 10:00"
    assert ingest_and_get_alerts(("A", 5000, "2024-01-01"), ("A", 2000, start)) == []
    assert ingest_and_get_alerts(("B", 1000, "2024-01-05 12:01")) == [
        ("A", at(start), None, 2000)
    ]
    end = "2024-01-05 13:00"
    assert ingest_and_get_alerts(("A", 5000, end)) == [("A", at(start), at(end), 2000)]
    assert ingest_and_get_alerts(("A", 5000, "2024-01-05 12:00")) == []


def test_late_event_alone_updates_violations_for_much_later_purchases(spark, tmp_path):
    loaded_at = at("2024-04-01")
    received_at = at("2024-03-20")
    data_dir = write_tables(
        tmp_path, purchases=[("p", received_at, None, 9.0, 3000, "A", loaded_at)]
    )

    def ingest_and_get_violations(radius, time):
        add_file(data_dir, "radius_log", [("A", radius, at(time), loaded_at)])
        return to_sorted_rows(
            jobs()["stream_out_of_radius_purchases"](spark, data_dir, f"{tmp_path}/out")
        )

    assert ingest_and_get_violations(2000, "2024-01-01") == [
        ("p", "A", received_at, 2000, 1000)
    ]
    assert ingest_and_get_violations(3000, "2024-01-02") == []


def test_routing_is_independent_of_batch_boundaries(spark, tmp_path):
    job_name = "stream_late_purchase_routing"
    out_dir = str(tmp_path / "out")
    rows = sorted(
        generate_edge_case_tables(seed=3)["purchases"], key=lambda row: row[-1]
    )
    mid_load_indices = [
        n for n in range(1, len(rows)) if rows[n - 1][-1] == rows[n][-1]
    ]
    first_split, second_split = sorted(random.Random(0).sample(mid_load_indices, 2))

    add_file(tmp_path, "purchases", rows[:first_split])
    jobs()[job_name](spark, str(tmp_path), out_dir)
    add_file(tmp_path, "purchases", rows[first_split:second_split])
    with stopping_before("late"):
        jobs()[job_name](spark, str(tmp_path), out_dir)
    add_file(tmp_path, "purchases", rows[second_split:])
    late_df = jobs()[job_name](spark, str(tmp_path), out_dir)

    assert_tables_equal(late_df, run_sql(str(tmp_path), build_sql_query(job_name)))
    main_table = LateArrivalRouter(spark, f"{out_dir}/streams/late_purchases").main
    assert main_table.read().count() + late_df.count() == len(rows)


@pytest.mark.parametrize("files_per_batch", [0, 1])
def test_routing_is_independent_of_load_order(
    spark, configure, tmp_path, files_per_batch
):
    configure(FILES_PER_BATCH, files_per_batch)
    job_name = "stream_late_purchase_routing"
    out_dir = str(tmp_path / "out")
    rows = generate_edge_case_tables(seed=3)["purchases"][:300]
    add_file(tmp_path, "purchases", rows[:100])
    jobs()[job_name](spark, str(tmp_path), out_dir)
    add_file(tmp_path, "purchases", rows[100:200])
    add_file(tmp_path, "purchases", rows[200:])
    with stopping_before("main"):
        jobs()[job_name](spark, str(tmp_path), out_dir)

    late_df = jobs()[job_name](spark, str(tmp_path), out_dir)
    assert_tables_equal(late_df, run_sql(str(tmp_path), build_sql_query(job_name)))
    main_table = LateArrivalRouter(spark, f"{out_dir}/streams/late_purchases").main
    assert main_table.read().count() + late_df.count() == len(rows)


def test_csv_files_are_ingested_exactly_once(spark, configure, tmp_path):
    configure(FILES_PER_BATCH, 1)
    landing_dir = tmp_path / "landing"
    out_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    assert jobs()["stream_purchase_csv_ingest"](
        spark, str(landing_dir), out_dir
    ).isEmpty()
    # Synthetic files; the first has a line with an unclosed quote.
    (landing_dir / "one.csv").write_text('p1,,,1.5,,A\n"p2,,,,,\np1,,,1.5,,A\n')
    (landing_dir / "two.csv").write_text(
        ",".join(PURCHASE_SCHEMA.names) + "\np3,,,,7,\n\n"
    )
    with stopping_before("quarantine"):
        jobs()["stream_purchase_csv_ingest"](spark, str(landing_dir), out_dir)

    assert to_sorted_rows(
        jobs()["stream_purchase_csv_ingest"](spark, str(landing_dir), out_dir)
    ) == [
        ("p1", None, None, 1.5, None, "A"),
        ("p1", None, None, 1.5, None, "A"),
        ("p3", None, None, None, 7, None),
    ]
    ingest = CsvIngest(spark, f"{out_dir}/streams/purchase_csv", PURCHASE_SCHEMA)
    [bad_row] = ingest.quarantine.read().collect()
    assert (bad_row.file_name[-7:], bad_row.raw_line, bad_row.reason) == (
        "one.csv",
        '"p2,,,,,',
        "quote",
    )
