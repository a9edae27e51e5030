"""Shared column names and raw table schemas."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AREA_ID = "delivery_area_id"
LOADED_AT = "loaded_at"

EVENT_ID = "delivery_radius_event_id"
EVENT_TIME = "event_started_timestamp"
EVENT_END = "event_ended_timestamp"
RADIUS = "delivery_radius_meters"
DEFAULT_RADIUS = "default_delivery_radius"

PURCHASE_ID = "purchase_id"
TIME_RECEIVED = "time_received"
TIME_DELIVERED = "time_delivered"
AMOUNT = "end_amount_with_vat_eur"
DISTANCE = "dropoff_distance_straight_line_metres"

PERIOD_START = "period_start"
PERIOD_END = "period_end"
AREA_HOUR_ID = "delivery_area_per_hour_id"

_STRING = StringType()
_TIMESTAMP = TimestampNTZType()


def _build_schema(columns: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _with_loaded_at(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(LOADED_AT, _TIMESTAMP)])


RADIUS_EVENT_SCHEMA = _build_schema(
    {AREA_ID: _STRING, RADIUS: LongType(), EVENT_TIME: _TIMESTAMP}
)
PERIOD_SCHEMA = _build_schema({PERIOD_START: _TIMESTAMP, PERIOD_END: _TIMESTAMP})
PURCHASE_SCHEMA = _build_schema(
    {
        PURCHASE_ID: _STRING,
        TIME_RECEIVED: _TIMESTAMP,
        TIME_DELIVERED: _TIMESTAMP,
        AMOUNT: DoubleType(),
        DISTANCE: IntegerType(),
        AREA_ID: _STRING,
    }
)
APP_RADIUS_EVENT_SCHEMA = _build_schema(
    {
        AREA_ID: _STRING,
        EVENT_TIME: _TIMESTAMP,
        "delivery_radius_km": DecimalType(12, 3),
        "change_reason": _STRING,
    }
)
APP_PURCHASE_SCHEMA = _build_schema(
    {
        PURCHASE_ID: _STRING,
        AREA_ID: _STRING,
        TIME_RECEIVED: _TIMESTAMP,
        TIME_DELIVERED: _TIMESTAMP,
        AMOUNT: DecimalType(12, 2),
        "order_note": _STRING,
    }
)
CSV_LINE_SCHEMA = _build_schema(
    {"line_id": LongType(), "file_name": _STRING, "raw_line": _STRING}
)

RAW_TABLE_SCHEMAS = {
    "radius_log": _with_loaded_at(RADIUS_EVENT_SCHEMA),
    "purchases": _with_loaded_at(PURCHASE_SCHEMA),
    "hourly_periods": PERIOD_SCHEMA,
    "app_radius_log": _with_loaded_at(APP_RADIUS_EVENT_SCHEMA),
    "app_purchases": _with_loaded_at(APP_PURCHASE_SCHEMA),
    "radius_log_csv": CSV_LINE_SCHEMA,
    "purchases_csv": CSV_LINE_SCHEMA,
    "hourly_periods_csv": CSV_LINE_SCHEMA,
}

# Business columns of the three main tables, as used in their CSV exports and staging views.
RECORD_SCHEMAS = {
    "radius_log": RADIUS_EVENT_SCHEMA,
    "purchases": PURCHASE_SCHEMA,
    "hourly_periods": PERIOD_SCHEMA,
}
