"""Entry points that run each maintenance job on a directory of input tables.

Recurring production jobs are replayed over the archive's ingestion history: each run sees only
the rows ingested before its run date.
"""

from collections.abc import Iterable, Sequence
from dataclasses import astuple
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onblock.functions.periods import (
    ingested_before,
    ingested_between,
    utc_date,
    utc_midnight,
)
from onblock.maintenance import (
    compaction,
    duplicates,
    gold_releases,
    revisions,
    silver_loads,
)
from onblock.maintenance.gated_loads import (
    QualityGateTables,
    build_load_report,
    load_with_quality_gate,
)
from onblock.maintenance.propagation import propagate_changes
from onblock.operators.stacking import with_labels, union_by_name
from onblock.plans import audit, gold
from onblock.plans.medallion import Lake
from onblock.plans.silver import silver_of, open_versioned_silver
from onblock.quality.rules import filter_valid_records
from onblock.schema import AIRLINE_COLUMNS, DATE, INT, build_schema
from onblock.session import run_concurrently
from onblock.sources import tables
from onblock.sources.parquet import empty_table, read_table, overwrite_and_read
from onblock.sources.releases import ReleaseStore
from onblock.sources.scratch import create_scratch_folder

RUN_DATES = (date(2019, 1, 1), date(2022, 1, 1))
PUBLICATION_DATES = (date(2017, 1, 1), date(2021, 1, 1), date(2025, 1, 1))
AS_OF_DATES = (
    date(2016, 6, 30),
    date(2019, 6, 30),
    date(2021, 1, 1),
    date(2025, 6, 30),
)


def incremental_silver_load(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Load Silver by watermark on each run date, then twice more; report yearly totals per run."""
    bronze = tables.monthly_delays(spark, data_dir)
    silver = open_versioned_silver(spark, create_scratch_folder(spark, "silver"))
    reports = []
    for run_no, run_date in enumerate([*run_dates, None, None], start=1):
        before = silver.snapshot()
        after = silver_loads.load_new_rows(
            silver, bronze.filter(ingested_before(run_date))
        )
        metrics = [
            F.count_if(silver_loads.is_after_watermark(before)).alias("rows_added"),
            F.count("*").alias("rows_stored"),
            F.sum("arr_flights").alias("total_flights"),
            silver_loads.get_watermark(after).alias("watermark"),
        ]
        reports.append(
            with_labels(silver.read(after).groupBy("year").agg(*metrics), run_no=run_no)
        )
    return union_by_name(reports)


def gated_incremental_load(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Load Silver incrementally through the quality gate and report each load's status per run."""
    bronze = tables.monthly_delays(spark, data_dir)
    gate_tables = QualityGateTables.under(spark, create_scratch_folder(spark, "lake"))
    reports = []
    for run_no, run_date in enumerate([*run_dates, None, None], start=1):
        load_with_quality_gate(
            gate_tables, bronze.filter(ingested_before(run_date)), run_no
        )
        reports.append(with_labels(build_load_report(gate_tables), run_no=run_no))
    return union_by_name(reports).drop("faulty_rows", "failed_checks")


def incremental_gold_refresh(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Refresh the airport rankings incrementally from new loads and return each run's rankings."""
    bronze = tables.monthly_delays(spark, data_dir)
    release_store = ReleaseStore(spark, create_scratch_folder(spark, "airports"))
    releases = [
        gold_releases.refresh_airport_rankings(
            release_store, bronze.filter(ingested_between(since, until))
        )
        for since, until in zip([None, *run_dates], [*run_dates, None])
    ]
    return union_by_name(
        with_labels(release.read("airport_rankings"), run_no=release.number)
        for release in releases
    )


def latest_record_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate Bronze, writing the latest ingested record per airline, airport and month."""
    root = create_scratch_folder(spark, "latest")
    bronze = tables.monthly_delays(spark, data_dir)
    duplicates.write_latest_records(bronze, f"{root}/records", f"{root}/keyless")
    return read_table(spark, f"{root}/records", duplicates.LATEST_RECORDS_SCHEMA)


def revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive partitioned by year, merge the revisions into it and return the result."""
    root = create_scratch_folder(spark, "revised")
    archive = revisions.open_archive(spark, f"{root}/archive")
    archive.append(tables.monthly_delays(spark, data_dir))
    revisions.merge_revisions(
        archive,
        tables.delay_revisions(spark, data_dir),
        revisions.open_revision_quarantine(spark, f"{root}/unusable"),
    )
    return archive.read().drop("ingested_at")


def revisions_to_gold(
    spark: SparkSession, data_dir: str, second_log_from: date = date(2024, 10, 1)
) -> DataFrame:
    """Apply two revision logs, then replay the first, and report Gold metrics after each run."""
    root = create_scratch_folder(spark, "lake")
    archive = revisions.open_archive(spark, Lake.under(root).bronze)
    archive.append(tables.monthly_delays(spark, data_dir))
    propagate_changes(archive, root)
    all_revisions = tables.delay_revisions(spark, data_dir)
    in_first_log = F.col("revised_at") < utc_midnight(second_log_from)
    reports = []
    for run_no, log_filter in enumerate(
        [in_first_log, ~in_first_log, in_first_log], start=1
    ):
        release = revisions.apply_revisions_to_lake(
            all_revisions.filter(log_filter), root
        )
        reports.append(
            with_labels(audit.unpivot_gold_metrics(release.read_all()), run_no=run_no)
        )
    return union_by_name(reports)


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how the pending revisions would change each year's records and average delay."""
    return revisions.compute_yearly_impact(
        tables.monthly_delays(spark, data_dir), tables.delay_revisions(spark, data_dir)
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of revised records with validity intervals (SCD Type 2)."""
    folder = f"{create_scratch_folder(spark, 'revised')}/history"
    return overwrite_and_read(
        revisions.build_version_history(tables.delay_revisions(spark, data_dir)), folder
    )


def gold_time_travel(
    spark: SparkSession,
    data_dir: str,
    publication_dates: Sequence[date] = PUBLICATION_DATES,
    reading_dates: Sequence[date] = AS_OF_DATES,
) -> DataFrame:
    """Publish the airline ranking on several dates, then read it as of each of ``reading_dates``."""
    silver = silver_of(spark, data_dir)
    release_store = ReleaseStore(spark, create_scratch_folder(spark, "releases"))
    table_name = "airline_performance"
    for day in publication_dates:
        ranking = gold.airline_performance(silver.filter(ingested_before(day)))
        release_store.publish({table_name: ranking}, utc_midnight(day))
    as_of_dfs = [
        empty_table(
            spark, build_schema(gold.SCHEMAS[table_name], as_of=DATE, version_no=INT)
        )
    ]
    for day in reading_dates:
        if release := gold_releases.get_release_as_of(release_store, day):
            as_of_dfs.append(
                with_labels(
                    release.read(table_name), as_of=day, version_no=release.number
                )
            )
    return union_by_name(as_of_dfs).select(
        "as_of",
        "version_no",
        *AIRLINE_COLUMNS,
        "total_flights",
        "avg_delay_per_flight",
        "performance_rank",
    )


def gold_release_changes(
    spark: SparkSession, data_dir: str, last_release: date = date(2024, 1, 1)
) -> DataFrame:
    """Publish Gold as of ``last_release`` and as of now, and return the metrics that differ."""
    silver = silver_of(spark, data_dir)
    release_store = ReleaseStore(spark, create_scratch_folder(spark, "releases"))
    previous_release = gold_releases.publish_gold(
        release_store, silver.filter(ingested_before(last_release))
    )
    return gold_releases.diff_releases(
        previous_release, gold_releases.publish_gold(release_store, silver)
    )


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to Silver by ingestion year, compact it and report row and file counts per year."""
    silver_df = silver_of(spark, data_dir)
    silver = open_versioned_silver(spark, create_scratch_folder(spark, "silver"))
    load_years = silver_df.select(F.year(utc_date("ingested_at"))).distinct().collect()
    load_filters = [
        ingested_between(date(year, 1, 1), date(year + 1, 1, 1))
        for (year,) in load_years
    ]
    run_concurrently(
        spark,
        [
            partial(silver.append, silver_df.filter(condition))
            for condition in load_filters
        ],
    )
    file_counts = spark.createDataFrame(
        map(astuple, compaction.compact(silver)),
        "partition string, files_before bigint, files_after bigint",
    )
    yearly_totals = audit.control_totals(silver.read(), ["year"])
    join_condition = F.col("year").eqNullSafe(F.col("partition").try_cast("int"))
    return yearly_totals.join(file_counts, join_condition).drop("partition")


def concurrent_load_and_backfill(
    spark: SparkSession,
    data_dir: str,
    loaded_until: date = date(2023, 1, 1),
    backfill_years: Iterable[int] = range(2018, 2023),
) -> DataFrame:
    """Load new months while a backfill drops old invalid records; report totals per snapshot.

    Both writers stage concurrently from the same base version. The load commits first, so years
    that received late-arriving rows are flagged ``conflicted``: the backfill had to rebuild them.
    """
    bronze = tables.monthly_delays(spark, data_dir)
    valid_bronze = filter_valid_records(bronze)
    silver = open_versioned_silver(spark, create_scratch_folder(spark, "silver"))
    silver_loads.load_new_rows(silver, bronze.filter(ingested_before(loaded_until)))
    writers = [
        partial(silver_loads.stage_load, silver, bronze),
        partial(silver_loads.stage_backfill, silver, valid_bronze, backfill_years),
    ]
    staged_load, staged_backfill = run_concurrently(spark, writers)
    snapshots = {"both_written": silver.snapshot()}
    snapshots["load_committed"] = (
        silver.commit(staged_load) if staged_load else silver.snapshot()
    )
    report = silver_loads.commit_backfill(silver, valid_bronze, staged_backfill)
    snapshots["backfill_committed"] = report.snapshot
    snapshot_rows = union_by_name(
        with_labels(silver.read(snapshot), moment=phase, version_no=snapshot.version)
        for phase, snapshot in snapshots.items()
    )
    conflicted = F.col("year").isin(*report.redone_years).eqNullSafe(True)
    yearly_totals = audit.control_totals(
        snapshot_rows, ["moment", "version_no", "year"]
    )
    return yearly_totals.withColumn("conflicted", conflicted)
