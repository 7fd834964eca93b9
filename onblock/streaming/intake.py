"""Ingest the live feed: validate and deduplicate flight reports and route them by status.

Duplicates can arrive at any time, so a watermark could never safely evict state. Batches are
deduplicated against the stored reports instead. A duplicate has the same report time as the
original, so each batch reads only the ids within its own time range, without shuffling them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from onblock.functions.columns import all_not_null
from onblock.functions.flights import OUTCOMES, has_outcome, is_overdue, report_lag
from onblock.functions.labels import first_matching_label
from onblock.functions.numbers import floor_div
from onblock.functions.periods import SECOND, utc_date
from onblock.operators.merges import append_new_rows
from onblock.schema import ARRIVALS_SCHEMA, BIGINT, DATE, STRING, build_schema
from onblock.session import run_concurrently
from onblock.sources.versioned import VersionedTable
from onblock.streaming.feed import REPORT_TIME_COLUMN, with_report_time
from onblock.streaming.sinks import foreach_batch, compact_if_needed

VALIDATED_REPORTS_SCHEMA = build_schema(
    ARRIVALS_SCHEMA, intake_status=STRING, report_lag_seconds=BIGINT, report_date=DATE
)


def validate_reports(arrivals: DataFrame) -> DataFrame:
    """Add each report's ``intake_status``, lag from the scheduled time, and report date."""
    is_valid = all_not_null("carrier", "airport", "scheduled_at") & has_outcome(
        *OUTCOMES
    )
    rejection_rules = {"invalid": ~is_valid, "overdue": is_overdue()}
    return arrivals.withColumns(
        {
            "intake_status": first_matching_label(rejection_rules, "accepted"),
            "report_lag_seconds": floor_div(report_lag(), SECOND),
            "report_date": utc_date("reported_at"),
        }
    )


def take_in(arrivals: DataFrame, folder: str) -> DataStreamWriter:
    """Store each flight's report exactly once, despite late or duplicate delivery."""
    spark = arrivals.sparkSession
    is_accepted = F.col("intake_status") == "accepted"
    route_filters = {"accepted": is_accepted, "set_aside": ~is_accepted}

    def write_route(batch_df: DataFrame, route: str) -> None:
        table = _reports_table(spark, folder, route)
        append_new_rows(
            table,
            batch_df.filter(route_filters[route]),
            "flight_id",
            [REPORT_TIME_COLUMN],
        )
        compact_if_needed(table)

    def process_batch(batch_df: DataFrame) -> None:
        run_concurrently(
            spark, [partial(write_route, batch_df, route) for route in route_filters]
        )

    return foreach_batch(with_report_time(validate_reports(arrivals)), process_batch)


def read_accepted_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the reports that passed validation, with all report columns."""
    return _reports_table(spark, folder, "accepted").read().drop(REPORT_TIME_COLUMN)


def read_rejected_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the invalid or overdue reports, with all report columns."""
    return _reports_table(spark, folder, "set_aside").read().drop(REPORT_TIME_COLUMN)


def _reports_table(spark: SparkSession, folder: str, route: str) -> VersionedTable:
    schema = build_schema(VALIDATED_REPORTS_SCHEMA, **{REPORT_TIME_COLUMN: BIGINT})
    return VersionedTable(
        spark, f"{folder}/{route}", schema, partition_by="report_date"
    )
