from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reachline.schemas import PURCHASE_SCHEMA
from reachline.sources import jobs
from reachline.sources.csv_lines import parse_lines
from tests.compare import to_sorted_rows
from tests.tables import at, make_df

# Synthetic CSV lines, most deliberately malformed, mapped to (rejection reason, field position).
EXPECTED_PARSE_RESULTS = {
    ",,,,,": (None, None),
    '"","","","","",""': (None, None),
    "a,2024-02-29 23:59:59.999999,2024-03-31 03:30:00,-0.125,-2147483648, ": (
        None,
        None,
    ),
    "\U0001f6f5" * 24 + ",,,007,000000000000000000001,": (None, None),
    '"a,,,,,': ("quote", None),
    'a"b,,,,,': ("quote", None),
    '"a" ,,,,,': ("quote", None),
    '"' + 'x""' * 20_000: ("quote", None),
    " ": ("field_count", None),
    "a;;;;;": ("field_count", None),
    "a,never,,,,,": ("field_count", None),
    "x" * 25 + ",never,,,,": ("value", 1),
    '"' + 'x""' * 20_000 + '",,,,,': ("value", 1),
    ",2023-02-29 00:00:00,,,,": ("value", 2),
    ",2024-01-01 24:00:00,,,,": ("value", 2),
    ",2024-01-01 23:59:60,,,,": ("value", 2),
    ",2024-01-01T00:00:00,,,,": ("value", 2),
    ",,2024-01-01 00:00:00.1234567,,,": ("value", 3),
    ",,2024-01-01,,,": ("value", 3),
    ',,,"12,50",,': ("value", 4),
    ",,,1e3,,": ("value", 4),
    ",,,1.,,": ("value", 4),
    ",,," + "9" * 400 + ",,": ("value", 4),
    ",,,,2147483648,": ("value", 5),
    ",,,,+1,": ("value", 5),
    ",,,, 1,": ("value", 5),
    ",,,,١,": ("value", 5),
    ",,,,1 ,": ("value", 5),
}
VALID_LINE = "a,1,2024-01-01 00:00:00\n"


def test_parse_lines_reports_first_validation_error(spark):
    lines = [*EXPECTED_PARSE_RESULTS, "", ",".join(PURCHASE_SCHEMA.names)]
    parsed = parse_lines(
        make_df(spark, "raw_line string", [(line,) for line in lines]), PURCHASE_SCHEMA
    )
    assert {
        r.raw_line: (r.reason, r.field_position) for r in parsed.collect()
    } == EXPECTED_PARSE_RESULTS


def test_quoted_fields_are_parsed_exactly(spark):
    line = '" a,""b"" ","2024-03-31 03:30:00.12","",12.5,"7",\\N'
    parsed = parse_lines(make_df(spark, "raw_line string", [(line,)]), PURCHASE_SCHEMA)
    assert to_sorted_rows(parsed.select(*PURCHASE_SCHEMA.names)) == [
        (' a,"b" ', at("2024-03-31 03:30:00.120"), None, 12.5, 7, "\\N")
    ]


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "good.csv").write_text(VALID_LINE * 2)
    return export_dir


def test_file_loads_are_atomic_and_idempotent(spark, tmp_path, exports, caplog):
    def load():
        return jobs.load_radius_log_csv(
            spark, "unused", str(tmp_path / "out"), str(exports)
        )

    # Synthetic file with a truncated second line.
    (exports / "bad.csv").write_text(VALID_LINE + "a,1\n")
    assert load().count() == 2
    assert "bad.csv" in caplog.text
    (exports / "bad.csv").write_text(VALID_LINE * 3)
    assert load().count() == 5
    assert load().count() == 5


def test_export_preserves_row_order_across_files(
    spark, configure, awkward_dir, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    row_count = jobs.ordered_log_export(spark, awkward_dir, str(tmp_path)).count()
    files = sorted(Path(tmp_path).rglob("*.parquet"))
    positions = pa.concat_tables(map(pq.read_table, files))["row_position"].to_pylist()
    assert len(files) > 1
    assert positions == list(range(1, row_count + 1))
