"""Incremental loads with a quality gate that validates each load once, before it reaches Silver.

The validation results, quarantine and Silver tables each commit a watermark with their rows, in
that order. After an interruption at any point, each table processes only the loads it is missing.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction
from math import inf
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onblock.maintenance import silver_loads
from onblock.maintenance.compaction import compact_staged
from onblock.maintenance.silver_loads import (
    WATERMARK,
    BackfillReport,
    is_after_watermark,
)
from onblock.operators.joins import broadcast_if_small
from onblock.plans.medallion import Lake
from onblock.plans.silver import to_silver, open_versioned_silver
from onblock.quality.expectations import check_loads, compute_load_metrics
from onblock.quality.quarantine import (
    MAX_INVALID_FRACTION,
    QUARANTINE_SCHEMA,
    validate_loads,
    quarantine_conditions,
    split_valid_invalid,
    with_published_row_counts,
)
from onblock.schema import BIGINT, BOOLEAN, INT, TIMESTAMP, build_schema
from onblock.sources.versioned import StagedChange, Snapshot, VersionedTable

VALIDATION_RESULTS_SCHEMA = build_schema(
    ingested_at=TIMESTAMP,
    judged_in_run=INT,
    accepted=BOOLEAN,
    row_count=BIGINT,
    faulty_rows=BIGINT,
    failed_checks=BIGINT,
)

# Prevents loads and backfills that ignore validation results from writing to a gated Silver table.
GATED = "gated"


@dataclass(frozen=True)
class QualityGateTables:
    """The three tables that gated loads maintain."""

    verdicts: VersionedTable
    quarantine: VersionedTable
    silver: VersionedTable

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> Self:
        """Open the tables at their default paths in the lake at ``root``."""
        return cls(
            VersionedTable(spark, f"{root}/verdicts", VALIDATION_RESULTS_SCHEMA),
            VersionedTable(spark, f"{root}/quarantine", QUARANTINE_SCHEMA),
            open_versioned_silver(spark, Lake.under(root).silver),
        )

    def is_in_use(self) -> bool:
        """Return whether this gate has validated any load."""
        return self.verdicts.snapshot().version > 0


def load_with_quality_gate(
    gate: QualityGateTables,
    bronze: DataFrame,
    run_no: int | None = None,
    bounds: DataFrame | None = None,
    max_invalid_fraction: Fraction = MAX_INVALID_FRACTION,
    rebalance: bool = False,
) -> Snapshot:
    """Validate new loads, quarantine rejected loads and invalid rows, and add the rest to Silver.

    A load is rejected if it has too many invalid rows or violates any of the learned ``bounds``.
    Results are tagged with ``run_no``, which defaults to the number of runs that validated a load.
    """
    silver_snapshot = gate.silver.own_snapshot(WATERMARK, GATED)
    quarantine_snapshot = gate.quarantine.own_snapshot(WATERMARK)
    validation_snapshot = gate.verdicts.own_snapshot(WATERMARK)
    pending_loads = bronze.filter(
        is_after_watermark(validation_snapshot) & is_after_watermark(silver_snapshot)
    )
    if (
        new_watermark := pending_loads.agg(F.unix_micros(F.max("ingested_at"))).first()[
            0
        ]
    ) is not None:
        results = _validate_loads(pending_loads, bounds, max_invalid_fraction)
        run_results = results.withColumn(
            "judged_in_run", F.lit(run_no or validation_snapshot.version + 1)
        )
        staged = gate.verdicts.stage(run_results)
        validation_snapshot = gate.verdicts.commit(
            StagedChange(validation_snapshot, staged, marks={WATERMARK: new_watermark})
        )
    if not _is_watermark_behind(silver_snapshot, validation_snapshot):
        return silver_snapshot

    valid_df, quarantined_df = _split_valid_and_quarantined(
        bronze, gate.verdicts.read(validation_snapshot)
    )
    if _is_watermark_behind(quarantine_snapshot, validation_snapshot):
        staged = gate.quarantine.stage(
            quarantined_df.filter(is_after_watermark(quarantine_snapshot))
        )
        gate.quarantine.commit(
            StagedChange(quarantine_snapshot, staged, marks=validation_snapshot.marks)
        )
    staged = gate.silver.stage(
        to_silver(valid_df.filter(is_after_watermark(silver_snapshot)))
    )
    folders = compact_staged(gate.silver, staged) if rebalance else staged
    return gate.silver.commit(
        StagedChange(
            silver_snapshot, folders, marks={**validation_snapshot.marks, GATED: True}
        )
    )


def backfill_with_quality_gate(
    gate: QualityGateTables, bronze: DataFrame, years: Iterable[int]
) -> BackfillReport:
    """Rebuild ``years`` from rows that passed validation and from loads that predate the gate."""
    base = gate.silver.own_snapshot(WATERMARK, GATED)
    results = gate.verdicts.read()
    validated_loads = broadcast_if_small(results.select("ingested_at"))
    accepted_df = _split_valid_and_quarantined(bronze, results)[0].unionByName(
        bronze.join(validated_loads, "ingested_at", "anti")
    )
    change = silver_loads.stage_backfill(gate.silver, accepted_df, years, base)
    # Raise on conflict instead of retrying: the conflicting load's validation result was not read.
    return BackfillReport(gate.silver.commit(change), frozenset())


def build_load_report(gate: QualityGateTables) -> DataFrame:
    """Return each load's validation result with its Silver and quarantine row counts."""
    quarantine_counts = (
        gate.quarantine.read()
        .groupBy("ingested_at")
        .agg(F.count("*").alias("quarantined_rows"))
    )
    loads = with_published_row_counts(gate.verdicts.read(), gate.silver.read())
    return loads.join(quarantine_counts, "ingested_at", "left").fillna(
        0, "quarantined_rows"
    )


def _validate_loads(
    loads: DataFrame, bounds: DataFrame | None, max_invalid_fraction: Fraction
) -> DataFrame:
    results = validate_loads(loads, max_invalid_fraction)
    if bounds is None:
        return results
    checks_by_load = check_loads(compute_load_metrics(loads), bounds).groupBy(
        "ingested_at"
    )
    failure_counts = checks_by_load.agg(
        F.count_if(~F.col("passed")).alias("failed_checks")
    )
    return (
        results.join(failure_counts, "ingested_at", "left")
        .fillna(0, "failed_checks")
        .withColumn("accepted", F.col("accepted") & (F.col("failed_checks") == 0))
    )


def _split_valid_and_quarantined(
    bronze: DataFrame, validation_results: DataFrame
) -> tuple[DataFrame, DataFrame]:
    load_status = broadcast_if_small(
        validation_results.select("ingested_at", "accepted")
    )
    return split_valid_invalid(
        bronze.join(load_status, "ingested_at"), quarantine_conditions()
    )


def _is_watermark_behind(snapshot: Snapshot, validation_snapshot: Snapshot) -> bool:
    return snapshot.marks.get(WATERMARK, -inf) < validation_snapshot.marks.get(
        WATERMARK, -inf
    )
