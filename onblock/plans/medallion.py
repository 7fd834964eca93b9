"""Pipeline entry point: run the Bronze, Silver and Gold stages, or any subset, in order.

Each stage reads only the stored output of the previous one. To resume a failed run from its last
completed layer, select the remaining stages and run again.
"""

import logging
import time
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import SparkSession

from onblock.plans.bronze import load_bronze, read_bronze
from onblock.plans.gold import MAJOR_AIRPORT_MIN_FLIGHTS, build_gold
from onblock.plans.silver import Transform, build_silver
from onblock.session import session_scope
from onblock.sources.parquet import is_streamed
from onblock.sources.versioned import check_overwrite_allowed, is_versioned

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lake:
    """Storage paths for the raw exports and the three layers."""

    raw: str
    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str, raw: str | None = None) -> "Lake":
        """Return the default layout under ``root``; ``raw`` overrides the path of the exports."""
        return cls(
            raw or f"{root}/raw", f"{root}/bronze", f"{root}/silver", f"{root}/gold"
        )


@dataclass(frozen=True)
class RunOptions:
    """Configuration for a pipeline run.

    Attributes:
        full_refresh: Overwrite all of Silver, not only the years present in Bronze.
        verify: Read Bronze and Silver back after writing them.
        min_flights: Minimum number of flights for an airport to be ranked.
        before_silver_write: Final transform applied to Silver, such as rebalancing or assertions.
    """

    full_refresh: bool = False
    verify: bool = False
    min_flights: float = MAJOR_AIRPORT_MIN_FLIGHTS
    before_silver_write: Transform | None = None


@dataclass(frozen=True)
class StageReport:
    """Rows written and elapsed time for one stage."""

    stage: str
    rows: int
    seconds: float


def run(
    lake: Lake,
    *,
    bronze: bool = False,
    silver: bool = False,
    gold: bool = False,
    options: RunOptions = RunOptions(),
    spark: SparkSession | None = None,
) -> list[StageReport]:
    """Run the selected stages in layer order, or all three if none is selected.

    A lake managed by streaming jobs or incremental loads is rejected before anything is written.
    Failures are logged and re-raised, and later stages are skipped. If no session is passed or
    active, one is created for the run and stopped afterwards.
    """
    stages = {
        "bronze": _run_bronze_stage,
        "silver": _run_silver_stage,
        "gold": _run_gold_stage,
    }
    selected = [
        name for name, enabled in zip(stages, (bronze, silver, gold)) if enabled
    ]
    reports = []
    with session_scope(spark) as session:
        _validate_targets(session, lake, selected or stages)
        for name in selected or stages:
            start_time = time.monotonic()
            try:
                row_count = stages[name](session, lake, options)
            except Exception as error:
                log.error(
                    "stage %s failed, later stages were not started: %s", name, error
                )
                raise
            reports.append(StageReport(name, row_count, time.monotonic() - start_time))
            log.info(
                "stage %s: %d rows in %.1f s", name, row_count, reports[-1].seconds
            )
    return reports


def _validate_targets(spark: SparkSession, lake: Lake, layers: Collection[str]) -> None:
    check_overwrite_allowed(spark, *(getattr(lake, layer) for layer in layers))
    is_incremental = is_versioned(spark, lake.silver) or is_streamed(spark, lake.silver)
    if "bronze" in layers and is_incremental:
        raise ValueError(
            f"{lake.silver} grows with Bronze, and would take a new one in again"
        )


def _run_bronze_stage(spark: SparkSession, lake: Lake, options: RunOptions) -> int:
    return load_bronze(spark, lake.raw, lake.bronze, options.verify)


def _run_silver_stage(spark: SparkSession, lake: Lake, options: RunOptions) -> int:
    counts = build_silver(
        read_bronze(spark, lake.bronze),
        lake.silver,
        options.full_refresh,
        options.verify,
        options.before_silver_write,
    )
    return counts.rows_written


def _run_gold_stage(spark: SparkSession, lake: Lake, options: RunOptions) -> int:
    return sum(build_gold(spark, lake.silver, lake.gold, options.min_flights).values())
