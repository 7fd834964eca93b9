"""Test data factories. All codes, names and values are synthetic."""

from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from onblock import schema
from onblock.plans.silver import to_silver

NAN = float("nan")
HEADER = ",".join(schema.SOURCE_COLUMNS)
FEED_START = datetime(2024, 1, 31, tzinfo=UTC)


def utc(year: int, month: int = 1, day: int = 1) -> datetime:
    return datetime(year, month, day, tzinfo=UTC)


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after `FEED_START`."""
    return FEED_START + timedelta(hours=hours)


def make_record(**overrides) -> dict:
    """Build a Bronze record. The defaults are valid: 100 flights averaging 12 minutes of delay."""
    return {
        **dict.fromkeys(schema.MEASURES, 0.0),
        "year": 2020,
        "month": 1,
        "carrier": "AA",
        "carrier_name": "Alder Air",
        "airport": "NOR",
        "airport_name": "Norby, NB: Field",
        "arr_flights": 100.0,
        "arr_del15": 20.0,
        "carrier_ct": 20.0,
        "arr_delay": 1200.0,
        "carrier_delay": 1200.0,
        "ingested_at": utc(2020, 3),
        **overrides,
    }


def make_revision(revision_id: int, day: int = 1, **overrides) -> dict:
    """Build an upsert revision from the `make_record` defaults, dated ``day`` of July 2024."""
    metadata = {
        "revision_id": revision_id,
        "revised_at": utc(2024, 7, day),
        "change_type": "upsert",
    }
    return make_record(**{**metadata, **overrides})


def make_flight(flight_id: int, due: float = 0, lag: float = 1, **overrides) -> dict:
    """Build an arrival event, by default for a flight that landed 30 minutes late.

    The flight is scheduled ``due`` hours after `FEED_START` and reported ``lag`` hours after that.
    """
    return {
        "flight_id": flight_id,
        "carrier": "AA",
        "origin": "SUD",
        "airport": "NOR",
        "scheduled_at": at(due),
        "reported_at": at(due) + timedelta(hours=lag),
        "outcome": "landed",
        "arr_delay": 30,
        **overrides,
    }


def make_csv_line(**overrides) -> str:
    """Format the `make_record` defaults as a CSV line; ``overrides`` are not quoted or escaped."""
    fields = {**make_record(), "airport_name": '"Norby, NB: Field"', **overrides}
    return ",".join(str(fields[column]) for column in schema.SOURCE_COLUMNS)


def make_archived_lines(files: dict[str, list[str]]) -> list[dict]:
    """Build `CSV_LINES_SCHEMA` rows from a mapping of file names to CSV lines."""
    lines = [
        (name, *line)
        for name, file_lines in files.items()
        for line in enumerate(file_lines, start=1)
    ]
    return [
        dict(zip(schema.CSV_LINES_SCHEMA.names, (line_id, *line)))
        for line_id, line in enumerate(lines)
    ]


def make_arrow_table(spark_schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(spark_schema))


def make_df(
    spark: SparkSession, spark_schema: StructType, rows: list[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spark_schema, rows), spark_schema)


def table(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    spark_schema = StructType.fromDDL(schema_ddl)
    return make_df(
        spark, spark_schema, [dict(zip(spark_schema.names, row)) for row in rows]
    )


def bronze(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, schema.BRONZE_SCHEMA, list(records))


def silver(spark: SparkSession, *records: dict) -> DataFrame:
    return to_silver(bronze(spark, *records))


def make_arrivals_df(spark: SparkSession, *flights: dict) -> DataFrame:
    return make_df(spark, schema.ARRIVALS_SCHEMA, list(flights))
