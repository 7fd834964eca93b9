"""Entry points that run each streaming job on a folder of input tables.

Each function replays the input as a file stream, stopping and restarting the job between
deliveries, and returns the job's output table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from onblock.plans.audit import control_totals
from onblock.plans.silver import read_silver, silver_of
from onblock.sources import tables
from onblock.sources.scratch import create_scratch_folder
from onblock.streaming import (
    corrections,
    episodes,
    intake,
    layers,
    monitors,
    monthly,
    status_board,
    turnarounds,
)
from onblock.streaming.replay import replay, replay_exports

FolderJob = Callable[[DataFrame, str], DataStreamWriter]


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports into Bronze across a restart; return control totals by file and year."""
    folder = create_scratch_folder(spark, "stream")
    job = partial(layers.append_to_bronze, folder=folder)
    replay_exports(tables.delay_csv_lines(spark, data_dir), job)
    return control_totals(
        layers.read_streamed_bronze(spark, folder), ["file_name", "year"]
    )


def stream_silver_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich records as they arrive, producing the same Silver table as the batch job."""
    bronze = tables.monthly_delays(spark, data_dir)
    folder = _replay_to_scratch(
        bronze, layers.append_to_silver, in_order_of="ingested_at"
    )
    return read_silver(spark, folder).drop("processed_at")


def stream_airline_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the Gold airline ranking as records arrive."""
    folder = _replay_to_scratch(
        tables.monthly_delays(spark, data_dir), layers.publish_airline_ranking
    )
    return layers.read_airline_ranking(spark, folder)


def stream_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply out-of-order revisions and return the current revised records."""
    folder = _replay_to_scratch(
        tables.delay_revisions(spark, data_dir), corrections.apply_revisions
    )
    return corrections.read_revised_records(spark, folder)


def stream_arrival_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the live feed and return one row per flight, labelled accepted, invalid or overdue."""
    folder = _replay_arrivals(spark, data_dir, intake.take_in)
    reports = intake.read_accepted_reports(spark, folder).unionByName(
        intake.read_rejected_reports(spark, folder)
    )
    return reports.select(
        "flight_id",
        "carrier",
        "airport",
        "scheduled_at",
        "intake_status",
        "report_lag_seconds",
    )


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the live feed into monthly records in the 21-column export schema."""
    job = partial(
        monthly.maintain_monthly_records,
        carriers=tables.carriers(spark, data_dir),
        airports=tables.airports(spark, data_dir),
    )
    return monthly.read_monthly_records(spark, _replay_arrivals(spark, data_dir, job))


def stream_hourly_airport_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly delay, on-time and cancellation metrics for each airport."""
    folder = _replay_arrivals(spark, data_dir, monitors.monitor_airport_hours)
    return monitors.read_airport_hours(spark, folder)


def stream_airline_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when an airline's average delay in a three-hour sliding window is High or Severe."""
    folder = _replay_arrivals(spark, data_dir, monitors.alert_on_airlines)
    return monitors.read_airline_alerts(spark, folder)


def stream_delay_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's live daily delay with its baseline for that calendar month."""
    job = partial(monitors.compare_with_baseline, silver=silver_of(spark, data_dir))
    return monitors.read_airport_days(spark, _replay_arrivals(spark, data_dir, job))


def stream_disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each airport's late and cancelled flights into episodes using a one-hour gap."""
    return episodes.read_episodes(
        spark, _replay_arrivals(spark, data_dir, episodes.track_episodes)
    )


def stream_inbound_delay_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join late flights to their aircraft's next flight to measure delay propagation."""
    folder = _replay_arrivals(spark, data_dir, turnarounds.store_delay_pairs)
    return turnarounds.read_delay_pairs(spark, folder)


def stream_airport_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each airport's status based on its 20 most recent flights."""
    folder = _replay_arrivals(spark, data_dir, status_board.maintain_board)
    return status_board.read_status_board(spark, folder)


def _replay_to_scratch(
    rows: DataFrame, job: FolderJob, in_order_of: str | None = None
) -> str:
    """Replay ``rows`` through ``job`` and return the scratch folder containing its output."""
    folder = create_scratch_folder(rows.sparkSession, "stream")
    replay(rows, lambda stream: job(stream, folder), in_order_of)
    return folder


def _replay_arrivals(spark: SparkSession, data_dir: str, job: FolderJob) -> str:
    return _replay_to_scratch(
        tables.flight_arrivals(spark, data_dir), job, in_order_of="reported_at"
    )
