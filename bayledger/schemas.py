"""Schemas for all input tables, and the constants they share."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

FEEDS = ("parking", "traffic")

# Maps each source to the capture column that holds its response.
RESPONSE_COLUMNS = {
    "parking": "parking_body",
    "traffic": "traffic_body",
    "page": "page_html",
}

# Car park letters: the five listed in a complete run, the private one, and the placeholder for an
# unresolved id.
PUBLIC_LETTERS = ("A", "B", "C", "E", "F")
PRIVATE_LETTER = "D"
UNKNOWN_LETTER = "?"

# The documented alert levels of the traffic feed, from least to most crowded.
ALERT_LEVELS = ("GREEN", "YELLOW", "RED")

# Composite keys: letters and run ids are unique only within a centre.
CAR_PARK_KEYS = ("centre_id", "car_park")
RUN_KEYS = ("centre_id", "run_id")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CAPTURES = _build_schema(
    run_id=LongType(),
    centre_id=LongType(),
    captured_at=TimestampType(),
    landed_at=TimestampType(),
    trigger_kind=StringType(),
    parking_body=StringType(),
    traffic_body=StringType(),
    page_html=StringType(),
)

PARKING_HISTORY_SCHEMA = _build_schema(
    centre_id=LongType(),
    retrieved_at=TimestampNTZType(),
    car_park=StringType(),
    occupied=LongType(),
    vacant=LongType(),
    total_occupied=LongType(),
    total_vacant=LongType(),
)

TRAFFIC_HISTORY_SCHEMA = _build_schema(
    centre_id=LongType(),
    retrieved_at=TimestampNTZType(),
    datestamp=DateType(),
    hour=IntegerType(),
    occupancy=DoubleType(),
    alert_level=StringType(),
)

HISTORY_SCHEMAS = {"parking": PARKING_HISTORY_SCHEMA, "traffic": TRAFFIC_HISTORY_SCHEMA}

TABLE_SCHEMAS = {
    "captures": CAPTURES,
    "parking_history": PARKING_HISTORY_SCHEMA,
    "parking_archive": StructType(
        [f for f in PARKING_HISTORY_SCHEMA if not f.name.startswith("total_")]
    ),
    "traffic_history": TRAFFIC_HISTORY_SCHEMA,
    "fallback_regions": _build_schema(
        centre_id=LongType(), region_id=StringType(), car_park=StringType()
    ),
    "car_parks": _build_schema(
        centre_id=LongType(), car_park=StringType(), car_park_name=StringType()
    ),
    "landed_files": _build_schema(
        centre_id=LongType(), file_path=StringType(), content=BinaryType()
    ),
    "history_files": _build_schema(
        centre_id=LongType(), feed=StringType(), content=StringType()
    ),
}
