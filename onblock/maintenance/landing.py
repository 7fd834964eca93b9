"""Recurring landing-to-Gold job that loads only new and redelivered exports."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from onblock.maintenance.propagation import open_downstream_silver, propagate_changes
from onblock.operators.joins import LookupTable
from onblock.plans.bronze import to_bronze
from onblock.plans.medallion import Lake
from onblock.schema import BIGINT, BRONZE_SCHEMA, STRING, build_schema
from onblock.sources.csv_exports import export_name, list_exports, read_exports
from onblock.sources.releases import Release
from onblock.sources.scratch import ScratchSpace
from onblock.sources.versioned import StagedChange, VersionedTable

log = logging.getLogger(__name__)

LANDED_BRONZE_SCHEMA = build_schema(BRONZE_SCHEMA, file_name=STRING)
LOADED_EXPORTS_SCHEMA = build_schema(file_name=STRING, signature=BIGINT)

# Links each Bronze version to its manifest of loaded exports, so both are updated atomically.
LOADED_EXPORTS_TABLE = "loaded_exports"


@dataclass(frozen=True)
class LandingReport:
    """The number of exports a run loaded, and the Gold release that includes them."""

    files_loaded: int
    release: Release


def open_landed_bronze(spark: SparkSession, root: str) -> VersionedTable:
    """Open the Bronze table under ``root``, partitioned by year and with a ``file_name`` column."""
    return VersionedTable(
        spark, Lake.under(root).bronze, LANDED_BRONZE_SCHEMA, partition_by="year"
    )


def landing_to_gold(
    spark: SparkSession, landing_folder: str, root: str
) -> LandingReport:
    """Load new or changed exports (by size or modification time) and update the lake at ``root``.

    Rows from a changed export replace its previous rows in every layer. Rows from an export that
    has been removed from ``landing_folder`` are retained.
    """
    bronze = open_landed_bronze(spark, root)
    open_downstream_silver(bronze, root)
    manifest = VersionedTable(
        spark, f"{root}/{LOADED_EXPORTS_TABLE}", LOADED_EXPORTS_SCHEMA
    )
    files_loaded = _load_pending_exports(bronze, manifest, landing_folder)
    log.info("%d exports loaded from %s", files_loaded, landing_folder)
    return LandingReport(files_loaded, propagate_changes(bronze, root))


def _load_pending_exports(
    bronze: VersionedTable, manifest: VersionedTable, landing_folder: str
) -> int:
    spark = bronze.spark
    base = bronze.own_snapshot(LOADED_EXPORTS_TABLE)
    loaded_exports = manifest.read_folders(base.marks.get(LOADED_EXPORTS_TABLE, []))
    with ScratchSpace(spark) as scratch:
        pending = LookupTable.of(
            list_exports(spark, landing_folder).join(
                loaded_exports, loaded_exports.columns, "anti"
            ),
            scratch,
        )
        if not pending.count:
            return 0

        def join_pending_exports(df: DataFrame, how: str) -> DataFrame:
            return df.join(pending.select("file_name").hinted(), "file_name", how)

        file_names = [name for name, _ in pending.rows.collect()]
        records = read_exports(spark, landing_folder, only=file_names).withColumn(
            "file_name", export_name()
        )
        staged, stale_partitions = bronze.stage(to_bronze(records)), frozenset()
        if not join_pending_exports(loaded_exports, "semi").isEmpty():
            stale_partitions = bronze.partitions_in(
                join_pending_exports(bronze.read(base), "semi")
            )
            existing_records = bronze.read_folders(base.folders_in(stale_partitions))
            staged += bronze.restage(join_pending_exports(existing_records, "anti"))
        manifest_folders = manifest.stage(
            join_pending_exports(loaded_exports, "anti").unionByName(pending.rows)
        )
        bronze.commit(
            StagedChange(
                base,
                staged,
                replaced=stale_partitions,
                marks={LOADED_EXPORTS_TABLE: manifest_folders},
            )
        )
        return pending.count
