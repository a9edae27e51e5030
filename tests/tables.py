"""Builders for small raw test tables. All data is synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reachline.functions.clock import DAY, HOUR, MICROSECOND, MINUTE
from reachline.schemas import RAW_TABLE_SCHEMAS, RECORD_SCHEMAS

at = datetime.fromisoformat


def make_arrow_table(schema: StructType, rows: list[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, table_or_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame using the named raw table's schema or a DDL schema string."""
    schema = RAW_TABLE_SCHEMAS.get(table_or_ddl) or StructType.fromDDL(table_or_ddl)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def add_file(data_dir: Path | str, table: str, rows: list[tuple]) -> None:
    """Append a Parquet part file to a raw table."""
    path = Path(data_dir, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(path.iterdir())):03d}.parquet"
    pq.write_table(make_arrow_table(RAW_TABLE_SCHEMAS[table], rows), path / file_name)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every raw table, leaving unspecified ones empty, and return the data directory."""
    for table in RAW_TABLE_SCHEMAS:
        add_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def make_periods(starts) -> list[tuple]:
    return [(start, start + HOUR) for start in starts]


_START = at("2024-01-20")
_DAYS = 76
_AREAS = ["busy", "a", "A", " a", "", "ä", "\U0001f6f5", "～"]
_RADII = [0, 1000, 2000, 2500, 5000, 5000, 5000, 9_999_999_999]
# Gaps between events, at and around the business rule thresholds.
_SHORT_GAPS = [
    MICROSECOND,
    MINUTE,
    2 * MINUTE,
    2 * MINUTE + MICROSECOND,
    15 * MINUTE,
    2 * HOUR,
]
_LONG_GAPS = [
    DAY,
    DAY + timedelta(seconds=59),
    DAY + MINUTE,
    2 * DAY,
    7 * DAY,
    33 * DAY,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate random tables with nulls, duplicates, corrections, late rows and boundary times."""
    rng = random.Random(seed)
    events = _generate_events(rng)
    sales = [_generate_purchase(rng, f"p{number}", events) for number in range(900)]
    sales += [
        _generate_purchase(rng, f"p{rng.randrange(900)}", events) for _ in range(150)
    ]
    events += [
        (area, rng.choice(_RADII), event_time)
        for area, _, event_time in rng.sample(events, 30)
    ]
    hours = [_START + n * HOUR for n in range(-30, _DAYS * 24) if rng.random() > 0.02]
    partly_misaligned_periods = make_periods(
        hour + HOUR / 2 * hour.day for hour in hours
    )
    app_events = [
        (f" {a.upper()}", t, Decimal(r) / 1000, None) for a, r, t in events[::5]
    ]
    app_sales = [
        (
            rng.choice([purchase_id, f"app-{purchase_id}"]),
            area,
            received,
            delivered,
            Decimal("12.50"),
            note,
        )
        for (purchase_id, received, delivered, _, _, area), note in zip(
            sales[::9], _AREAS * 20
        )
    ]
    return {
        "radius_log": _simulate_loads(rng, events, time_at=2),
        "purchases": _simulate_loads(rng, sales, time_at=1),
        "hourly_periods": make_periods(hours),
        "app_radius_log": _simulate_loads(rng, app_events, time_at=1),
        "app_purchases": _simulate_loads(rng, app_sales, time_at=2),
        "radius_log_csv": _to_csv_lines("radius_log", _generate_events(rng)[:60]),
        "purchases_csv": _to_csv_lines(
            "purchases", [_generate_purchase(rng, f"p{n}", events) for n in range(60)]
        ),
        "hourly_periods_csv": _to_csv_lines(
            "hourly_periods", partly_misaligned_periods
        ),
    }


def _generate_events(rng: random.Random) -> list[tuple]:
    events = [
        ("single", 1000, at("2024-01-31 10:00")),
        ("busy", 5000, _START - 2 * DAY),
    ]
    for area in _AREAS:
        event_time = _START + rng.randrange(4) * DAY
        long_gaps = (
            _LONG_GAPS[:3] if area == "busy" else _LONG_GAPS + _LONG_GAPS[:4] * 3
        )
        while event_time < _START + _DAYS * DAY:
            events.append((area, rng.choice(_RADII), event_time))
            event_time += rng.choice(long_gaps if rng.random() < 0.25 else _SHORT_GAPS)
            if rng.random() < 0.15:
                event_time = (
                    event_time.replace(minute=0, second=0, microsecond=0)
                    + rng.choice([1, 1.5]) * HOUR
                )
    return events


def _generate_purchase(
    rng: random.Random, purchase_id: str, events: list[tuple]
) -> tuple:
    area, _, event_time = rng.choice(events)
    received = (
        event_time
        + rng.choice([0, 0, -1, 15, -60, 180, -7 * 1440, rng.randrange(3000)]) * MINUTE
    )
    if rng.random() < 0.1:
        received = received.replace(
            hour=rng.choice([0, 3]), minute=0, second=0, microsecond=0
        )
    delivered = (
        received + rng.choice([-5, 0, 15, 30, 180, rng.randrange(90), 50_000]) * MINUTE
    )
    amount = rng.choice(
        [0.0, -4.35, 0.07, 19.99, 19.99, 2e10, rng.randrange(9000) / 100]
    )
    distance = rng.choice(
        [-1, 0, 500, 2000, 5001, 8000, 2_000_000_000, rng.randrange(6000)]
    )
    return (
        purchase_id,
        received,
        delivered,
        amount,
        distance,
        rng.choice([area] * 30 + ["unlogged"]),
    )


def _simulate_loads(
    rng: random.Random, records: list[tuple], time_at: int
) -> list[tuple]:
    rows = []
    for record in records + rng.sample(records, len(records) // 10):
        delay = rng.choice([1] * 8 + [-30, 30, 200, 900]) * HOUR
        loaded_at = record[time_at].replace(minute=0, second=0, microsecond=0) + delay
        rows.append(
            (*[None if rng.random() < 0.02 else value for value in record], loaded_at)
        )
    return rng.sample(rows, len(rows))


def _to_csv_lines(table: str, records: list[tuple]) -> list[tuple]:
    """Return numbered lines of three CSV files: plain with header, quoted and deliberately malformed."""
    unquoted = [",".join(map(str, record)) for record in records]
    files = {
        "plain.csv": [",".join(RECORD_SCHEMAS[table].names), *unquoted[0::3], ""],
        "quoted.csv": ['"' + line.replace(",", '","') + '"' for line in unquoted[1::3]],
        "broken.csv": [
            *unquoted[2::3],
            f'"{unquoted[0]}',
            f"{unquoted[0]},",
            unquoted[0].replace("-", "/"),
        ],
    }
    lines = [
        (file_name, line)
        for file_name, file_lines in files.items()
        for line in file_lines
    ]
    return [(line_number, *line) for line_number, line in enumerate(lines)]
