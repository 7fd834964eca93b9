"""Schemas for every input and layer, and the column groups shared across jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base``, if given, followed by nullable ``columns``."""
    base_fields = base.fields if base else []
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


# The five delay causes, in export column order.
CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")
CAUSE_COUNTS = tuple(f"{cause}_ct" for cause in CAUSES)
CAUSE_MINUTES = tuple(f"{cause}_delay" for cause in CAUSES)

# The causes that have a percentage column in Silver; Gold reports security as the remainder.
SHARED_CAUSES = ("carrier", "weather", "nas", "late_aircraft")

# The columns of an export, in file order: six dimensions, then fifteen measures.
DIMENSION_COLUMNS = (
    "year",
    "month",
    "carrier",
    "carrier_name",
    "airport",
    "airport_name",
)
MEASURES = (
    "arr_flights",
    "arr_del15",
    *CAUSE_COUNTS,
    "arr_cancelled",
    "arr_diverted",
    "arr_delay",
    *CAUSE_MINUTES,
)
SOURCE_COLUMNS = (*DIMENSION_COLUMNS, *MEASURES)

AIRLINE_COLUMNS = ("carrier", "carrier_name")
AIRPORT_COLUMNS = ("airport", "airport_name")
SERVICE_KEY = ("carrier", "airport")
RECORD_KEY = (*SERVICE_KEY, "year", "month")

SOURCE_SCHEMA = build_schema(
    year=INT,
    month=INT,
    **dict.fromkeys((*AIRLINE_COLUMNS, *AIRPORT_COLUMNS), STRING),
    **dict.fromkeys(MEASURES, DOUBLE),
)

BRONZE_SCHEMA = build_schema(SOURCE_SCHEMA, ingested_at=TIMESTAMP)

SILVER_SCHEMA = build_schema(
    BRONZE_SCHEMA,
    on_time_pct=DOUBLE,
    cancellation_rate=DOUBLE,
    avg_delay_per_flight=DOUBLE,
    delay_category=STRING,
    dominant_cause=STRING,
    **{f"pct_{cause}_delay": DOUBLE for cause in SHARED_CAUSES},
    processed_at=TIMESTAMP,
)

CSV_LINES_SCHEMA = build_schema(
    line_id=BIGINT, file_name=STRING, line_no=BIGINT, line_text=STRING
)

REVISIONS_SCHEMA = build_schema(
    SOURCE_SCHEMA, revision_id=BIGINT, revised_at=TIMESTAMP, change_type=STRING
)

ARRIVALS_SCHEMA = build_schema(
    flight_id=BIGINT,
    inbound_flight_id=BIGINT,
    carrier=STRING,
    tail_number=STRING,
    origin=STRING,
    airport=STRING,
    scheduled_at=TIMESTAMP,
    reported_at=TIMESTAMP,
    outcome=STRING,
    arr_delay=INT,
    **dict.fromkeys(CAUSE_MINUTES, INT),
)

AIRPORTS_SCHEMA = build_schema(
    airport=STRING,
    airport_name=STRING,
    city=STRING,
    state_code=STRING,
    region_name=STRING,
    hub_class=STRING,
)

CARRIERS_SCHEMA = build_schema(
    carrier=STRING,
    carrier_name=STRING,
    carrier_type=STRING,
    merged_into=STRING,
    merged_year=INT,
)
