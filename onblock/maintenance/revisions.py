"""Merge revisions into monthly records, preview their impact and build their version history."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onblock.functions.columns import all_not_null, is_true
from onblock.functions.kpis import delay_per_flight, has_flights
from onblock.functions.numbers import to_hundredths, mean_of_hundredths, sum_where
from onblock.maintenance.propagation import open_downstream_silver, propagate_changes
from onblock.operators.joins import LookupTable, as_lookup
from onblock.operators.latest import max_row_per_key
from onblock.operators.merges import append_new_rows, find_existing_matches, upsert
from onblock.operators.sequencing import with_running_count_and_successor
from onblock.operators.stacking import with_labels
from onblock.plans.medallion import Lake
from onblock.plans.silver import fill_measures
from onblock.schema import (
    BIGINT,
    BRONZE_SCHEMA,
    RECORD_KEY,
    REVISIONS_SCHEMA,
    build_schema,
)
from onblock.session import run_concurrently
from onblock.sources.releases import Release
from onblock.sources.scratch import ScratchSpace, materialize
from onblock.sources.versioned import VersionedTable

ARCHIVE_SCHEMA = build_schema(BRONZE_SCHEMA, revision_id=BIGINT)

# The latest revision takes precedence; the higher id breaks timestamp ties.
REVISION_ORDER = ("revised_at", "revision_id")


def is_upsert() -> Column:
    """True for a revision that inserts or replaces a full record, false for a delete."""
    return F.col("change_type") == "upsert"


def is_valid_revision() -> Column:
    """True for an upsert or delete that has a complete key; never null."""
    return is_true(F.col("change_type").isin("upsert", "delete")) & all_not_null(
        *RECORD_KEY
    )


def open_archive(spark: SparkSession, folder: str) -> VersionedTable:
    """Open the archive table, partitioned by year.

    Revised records carry their ``revision_id`` and use ``revised_at`` as their ``ingested_at``.
    """
    return VersionedTable(spark, folder, ARCHIVE_SCHEMA, partition_by="year")


def open_revision_quarantine(spark: SparkSession, folder: str) -> VersionedTable:
    """Open the quarantine table for revisions with an incomplete key or unknown change type."""
    return VersionedTable(spark, folder, REVISIONS_SCHEMA)


def winning_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest valid revision (upsert or delete) for each record key."""
    return max_row_per_key(
        revisions.filter(is_valid_revision()), RECORD_KEY, REVISION_ORDER
    )


def set_aside_unusable(revisions: DataFrame, unusable: VersionedTable) -> None:
    """Quarantine invalid revisions in ``unusable``, appending each only once."""
    append_new_rows(unusable, revisions.filter(~is_valid_revision()), "revision_id")


def merge_revisions(
    archive: VersionedTable, revisions: DataFrame, unusable: VersionedTable
) -> None:
    """Merge a revision log into the archive, applying the latest upsert or delete per key.

    Only affected year partitions are rewritten, in one atomic commit, so an interrupted merge is
    safe to rerun. Incoming revisions always overwrite existing rows: merge logs in chronological
    order, or use `apply_revisions_to_lake` for revisions that arrive out of order.
    """
    latest_revisions = winning_revisions(revisions).withColumnRenamed(
        "revised_at", "ingested_at"
    )
    jobs = [
        lambda: upsert(
            archive, materialize(latest_revisions), RECORD_KEY, keep=is_upsert()
        ),
        partial(set_aside_unusable, revisions, unusable),
    ]
    run_concurrently(archive.spark, jobs)


def apply_revisions_to_lake(revisions: DataFrame, root: str) -> Release:
    """Merge revisions into a lake's Bronze table (see `open_archive`) and propagate them to Gold.

    Logs may arrive out of order or more than once: applied revisions are tracked, and only a newer
    revision for a key takes effect. They are recorded after the Bronze commit, so a run interrupted
    between the two steps reapplies the same revisions on retry.
    """
    spark = revisions.sparkSession
    archive = open_archive(spark, Lake.under(root).bronze)
    archive.own_snapshot()
    open_downstream_silver(archive, root)
    applied = VersionedTable(
        spark, f"{root}/applied_revisions", REVISIONS_SCHEMA, partition_by="year"
    )
    with ScratchSpace(spark) as scratch:
        incoming = scratch.store(winning_revisions(revisions))
        existing = find_existing_matches(applied, incoming, RECORD_KEY)
        # Ties resolve to the stored row, so redelivered revisions are ignored.
        candidates = with_labels(incoming, is_stored=False).unionByName(
            with_labels(existing, is_stored=True)
        )
        new_revisions = LookupTable.of(
            winning_revisions(candidates).filter(~F.col("is_stored")), scratch
        )
        if new_revisions.count:
            records = new_revisions.rows.withColumnRenamed("revised_at", "ingested_at")
            upsert(archive, records, RECORD_KEY, keep=is_upsert())
            applied.append(applied.rebalanced(new_revisions.rows))
    set_aside_unusable(
        revisions, open_revision_quarantine(spark, f"{root}/unusable_revisions")
    )
    return propagate_changes(archive, root)


def compute_yearly_impact(bronze: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compute how ``revisions`` would change each year's records, flights and average delay."""
    columns = [*RECORD_KEY, "arr_flights", "arr_delay"]
    latest_revisions = as_lookup(
        winning_revisions(revisions.select(*columns, *REVISION_ORDER, "change_type"))
    )
    revised_keys = latest_revisions.select(*RECORD_KEY, "revision_id")
    existing = bronze.select(*columns).join(revised_keys, list(RECORD_KEY), "left")
    records = fill_measures(
        existing.unionByName(latest_revisions, allowMissingColumns=True)
    )

    is_stored = F.isnull("change_type")
    phase_filters = {
        "before": is_stored,
        "after": F.isnull("revision_id") | is_upsert(),
    }
    measures = {"rows": F.lit(1), "flights": "arr_flights", "delay": "delay_hundredths"}
    sums = [
        sum_where(has_flights() & condition, measure).alias(f"{name}_{phase}")
        for phase, condition in phase_filters.items()
        for name, measure in measures.items()
    ]
    was_stored = F.col("was_stored")
    upserted = F.col("upserted")
    return (
        records.filter(F.isnotnull("year"))
        .withColumn("delay_hundredths", to_hundredths(delay_per_flight()))
        # A key's latest revision and the existing rows it supersedes share a revision id. A year's
        # unrevised rows form a single group with a null revision id.
        .groupBy("year", "revision_id")
        .agg(
            F.some(is_stored).alias("was_stored"),
            F.some(is_upsert()).alias("upserted"),
            *sums,
        )
        .groupBy("year")
        .agg(
            F.count_if(upserted & ~was_stored).alias("keys_inserted"),
            F.count_if(upserted & was_stored).alias("keys_replaced"),
            F.count_if(~upserted & was_stored).alias("keys_deleted"),
            *(
                F.sum(f"flights_{phase}").alias(f"flights_{phase}")
                for phase in phase_filters
            ),
            *(
                _average_delay(phase).alias(f"avg_delay_{phase}")
                for phase in phase_filters
            ),
        )
    )


def build_version_history(revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per upsert, valid until the key's next upsert or delete."""
    measures = ["arr_flights", "arr_del15", "arr_delay"]
    valid_df = revisions.filter(is_valid_revision()).select(
        *RECORD_KEY, *REVISION_ORDER, "change_type", *measures
    )
    ordered_df = with_running_count_and_successor(
        valid_df.distinct(),
        RECORD_KEY,
        REVISION_ORDER,
        is_upsert(),
        ["revised_at", "change_type"],
    )
    return ordered_df.filter(is_upsert()).select(
        "revision_id",
        *RECORD_KEY,
        F.col("running_count").cast("int").alias("version_no"),
        *measures,
        F.col("revised_at").alias("valid_from"),
        F.col("successor.revised_at").alias("valid_to"),
        F.col("successor.change_type").alias("ended_by"),
        F.isnull("successor").alias("is_current"),
    )


def _average_delay(phase: str) -> Column:
    return mean_of_hundredths(F.sum(f"delay_{phase}"), F.sum(f"rows_{phase}"))
