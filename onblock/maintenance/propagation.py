"""Propagate changes from a versioned Bronze table through Silver to Gold, by year partition.

Silver is derived from Bronze, yearly totals from Silver, and Gold from those totals alone. Each
step records the source version it last processed and reprocesses only the years changed since.
An interrupted run can therefore be rerun safely, and a run with no changes writes nothing.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onblock.operators.rollup import (
    KPI_TOTALS,
    SHARE_TOTALS,
    aggregate_totals,
    total_aggregates,
)
from onblock.plans import gold
from onblock.plans.medallion import Lake
from onblock.plans.silver import to_silver, open_versioned_silver
from onblock.schema import (
    AIRLINE_COLUMNS,
    AIRPORT_COLUMNS,
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    STRING,
    build_schema,
)
from onblock.sources.releases import Release, ReleaseStore
from onblock.sources.scratch import materialize
from onblock.sources.versioned import (
    StagedChange,
    Snapshot,
    VersionedTable,
    partition_of,
)

SOURCE_VERSION_KEY = "source_version"
PUBLISHED_SOURCE_VERSION_KEY = "published_source_version"

_TOTALS = (*KPI_TOTALS, *SHARE_TOTALS)
YEARLY_TOTALS_SCHEMA = build_schema(
    year=INT,
    per_airport=BOOLEAN,
    **dict.fromkeys((*AIRLINE_COLUMNS, *AIRPORT_COLUMNS), STRING),
    **dict.fromkeys(_TOTALS, DOUBLE) | {"row_count": BIGINT},
)


def open_downstream_silver(bronze: VersionedTable, root: str) -> VersionedTable:
    """Open the Silver table under ``root``, raising if another load strategy maintains it."""
    silver = open_versioned_silver(bronze.spark, Lake.under(root).silver)
    silver.own_snapshot(SOURCE_VERSION_KEY)
    return silver


def propagate_changes(bronze: VersionedTable, root: str) -> Release:
    """Bring the lake at ``root`` up to date with ``bronze``, and return its Gold release."""
    silver = open_downstream_silver(bronze, root)
    totals = VersionedTable(
        bronze.spark, f"{root}/totals", YEARLY_TOTALS_SCHEMA, partition_by="year"
    )
    store = ReleaseStore(bronze.spark, f"{root}/releases")
    _sync_from_source(silver, bronze, to_silver)
    totals_snapshot = _sync_from_source(totals, silver, _aggregate_yearly_totals)
    source_version = totals_snapshot.marks.get(SOURCE_VERSION_KEY, 0)
    if totals_snapshot.marks.get(PUBLISHED_SOURCE_VERSION_KEY) != source_version:
        store.publish(_derive_gold_tables(totals.read(totals_snapshot)))
        totals.commit(
            StagedChange(
                totals_snapshot,
                [],
                marks={PUBLISHED_SOURCE_VERSION_KEY: source_version},
            )
        )
    return store.latest()


def _sync_from_source(
    target: VersionedTable,
    source: VersionedTable,
    transform: Callable[[DataFrame], DataFrame],
) -> Snapshot:
    """Transform and append new source data, rebuilding any year that had source folders removed."""
    base = target.snapshot()
    latest = source.snapshot()
    last_synced = source.snapshot(base.marks.get(SOURCE_VERSION_KEY, 0))
    if not latest.changed_since(last_synced):
        return base
    stale_partitions = frozenset(
        map(partition_of, set(last_synced.folders).difference(latest.folders))
    )
    pending_folders = (
        set(latest.folders)
        .difference(last_synced.folders)
        .union(latest.folders_in(stale_partitions))
    )
    staged = target.restage(transform(source.read_folders(pending_folders)))
    return target.commit(
        StagedChange(
            base,
            staged,
            replaced=stale_partitions,
            marks={SOURCE_VERSION_KEY: latest.version},
        )
    )


def _aggregate_yearly_totals(silver: DataFrame) -> DataFrame:
    airline_year = [*AIRLINE_COLUMNS, "year"]
    airport_year = [*AIRPORT_COLUMNS, "year"]
    grouped = silver.groupingSets(
        [airline_year, airport_year], *airline_year, *AIRPORT_COLUMNS
    )
    per_airport = (F.grouping("airport") == 0).alias("per_airport")
    return grouped.agg(*total_aggregates(silver, _TOTALS), per_airport)


def _derive_gold_tables(totals: DataFrame) -> dict[str, DataFrame]:
    airport_totals = materialize(
        aggregate_totals(totals.filter("per_airport"), AIRPORT_COLUMNS)
    )
    return gold.derive_gold_from_totals(
        totals.filter(~F.col("per_airport")), airport_totals
    )
