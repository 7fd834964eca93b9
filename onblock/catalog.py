"""Registry of named queries and streaming jobs."""

import inspect
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from onblock.analytics import queries as analytics_queries
from onblock.maintenance import queries as maintenance_queries
from onblock.models import queries as model_queries
from onblock.plans import queries as medallion_queries
from onblock.plans.silver import silver_of
from onblock.quality import queries as quality_queries
from onblock.schema import ARRIVALS_SCHEMA, BRONZE_SCHEMA, REVISIONS_SCHEMA
from onblock.sources import tables
from onblock.sources.csv_exports import watch_exports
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
from onblock.streaming import queries as streaming_queries
from onblock.streaming.runner import watch_folder

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    medallion_queries,
    quality_queries,
    maintenance_queries,
    analytics_queries,
    model_queries,
    streaming_queries,
)


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions; each takes a session and a folder of tables."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition: its source reader, job function and static lookup tables."""

    watch: Callable[..., DataFrame]
    job: Callable[..., DataStreamWriter]
    lookups: Mapping[str, Query] = field(default_factory=dict)


_read_bronze_stream = partial(watch_folder, schema=BRONZE_SCHEMA)
_read_revisions_stream = partial(watch_folder, schema=REVISIONS_SCHEMA)
_read_arrivals_stream = partial(watch_folder, schema=ARRIVALS_SCHEMA)

STREAM_JOBS = {
    "bronze": StreamJob(watch_exports, layers.append_to_bronze),
    "silver": StreamJob(_read_bronze_stream, layers.append_to_silver),
    "airline-ranking": StreamJob(_read_bronze_stream, layers.publish_airline_ranking),
    "revisions": StreamJob(_read_revisions_stream, corrections.apply_revisions),
    "intake": StreamJob(_read_arrivals_stream, intake.take_in),
    "monthly-records": StreamJob(
        _read_arrivals_stream,
        monthly.maintain_monthly_records,
        {"carriers": tables.carriers, "airports": tables.airports},
    ),
    "airport-hours": StreamJob(_read_arrivals_stream, monitors.monitor_airport_hours),
    "airline-alerts": StreamJob(_read_arrivals_stream, monitors.alert_on_airlines),
    "airport-days": StreamJob(
        _read_arrivals_stream, monitors.compare_with_baseline, {"silver": silver_of}
    ),
    "episodes": StreamJob(_read_arrivals_stream, episodes.track_episodes),
    "turnarounds": StreamJob(_read_arrivals_stream, turnarounds.store_delay_pairs),
    "status-board": StreamJob(_read_arrivals_stream, status_board.maintain_board),
}
