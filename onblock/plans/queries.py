"""Medallion jobs and reports, each runnable against a directory of input tables.

Jobs that write layers use a fresh scratch lake and return results read back from it.
"""

from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onblock.functions.periods import ingested_before
from onblock.operators.stacking import with_labels, union_by_name
from onblock.plans import audit, gold, leaderboards, medallion
from onblock.plans.bronze import load_bronze, read_bronze
from onblock.plans.medallion import Lake
from onblock.plans.scratch_lakes import (
    create_scratch_lake,
    lake_with_exports,
    lake_with_silver,
)
from onblock.plans.silver import (
    query_silver,
    build_silver,
    read_silver,
    silver_of,
    write_silver,
)
from onblock.schema import BRONZE_SCHEMA, SILVER_SCHEMA
from onblock.session import run_concurrently
from onblock.sources import tables
from onblock.sources.parquet import read_with_inferred_schema, write_table
from onblock.sources.scratch import materialize, create_scratch_folder

SEVERITY_BY_CAUSE_SQL = """
    SELECT year, delay_category, dominant_cause,
           count(*) AS row_count,
           sum(arr_flights) AS total_flights,
           count(*) / sum(count(*)) OVER (PARTITION BY year) AS share_of_year
    FROM silver_flights
    GROUP BY year, delay_category, dominant_cause
"""


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into Bronze with the declared schema, tolerating malformed lines."""
    with lake_with_exports(spark, data_dir) as lake:
        load_bronze(spark, lake.raw, lake.bronze, verify=True)
    return read_bronze(spark, lake.bronze).drop("ingested_at")


def silver_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the archive, add per-record KPIs and write the result partitioned by year."""
    folder = create_scratch_lake(spark).silver
    build_silver(tables.monthly_delays(spark, data_dir), folder, verify=True)
    return read_silver(spark, folder).drop("processed_at")


def gold_airline_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold ranking of airlines, lowest average delay per flight first."""
    return _build_gold_table(
        spark, data_dir, "airline_performance", gold.airline_performance
    )


def gold_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold table of average delay cause shares per airline."""
    return _build_gold_table(spark, data_dir, "delay_causes", gold.delay_causes)


def gold_airport_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold ranking of major airports, highest average delay per flight first."""
    return _build_gold_table(spark, data_dir, "airport_rankings", gold.airport_rankings)


def gold_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold table of yearly KPIs with their year-over-year changes."""
    return _build_gold_table(spark, data_dir, "yearly_trends", gold.yearly_trends)


def _build_gold_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    derive: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    with lake_with_silver(spark, data_dir) as lake:
        gold.write_gold(derive(read_silver(spark, lake.silver)), lake.gold, name)
    return gold.read_gold(spark, lake.gold, name)


def gold_build_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four Gold tables from one scan of stored Silver and return their manifest."""
    with lake_with_silver(spark, data_dir) as lake:
        gold.build_gold(spark, lake.silver, lake.gold)
    return audit.build_gold_manifest(gold.read_all_gold(spark, lake.gold))


def gold_selected_years(
    spark: SparkSession, data_dir: str, years: Iterable[int] = (2022, 2023)
) -> DataFrame:
    """Rank airlines over the given years, reading only those Silver partitions."""
    folder = create_scratch_lake(spark).silver
    build_silver(tables.monthly_delays(spark, data_dir), folder)
    return gold.airline_performance(
        gold.filter_years(read_silver(spark, folder), years)
    )


def medallion_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage from the raw CSV files and return all Gold metrics in long format."""
    with lake_with_exports(spark, data_dir) as lake:
        medallion.run(lake, spark=spark)
    return audit.unpivot_gold_metrics(gold.read_all_gold(spark, lake.gold))


def medallion_selected_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Silver and Gold, then Bronze and Gold, then all stages; report layer sizes per run."""
    stage_selections = [
        {"silver": True, "gold": True},
        {"bronze": True, "gold": True},
        {},
    ]
    sizes = []
    with lake_with_exports(spark, data_dir) as lake:
        write_table(tables.monthly_delays(spark, data_dir), lake.bronze)
        for run_no, stage_flags in enumerate(stage_selections, start=1):
            medallion.run(lake, spark=spark, **stage_flags)
            sizes.append(
                with_labels(materialize(_layer_sizes(spark, lake)), run_no=run_no)
            )
    return union_by_name(sizes)


def _layer_sizes(spark: SparkSession, lake: Lake) -> DataFrame:
    layers = [
        ("bronze", read_bronze(spark, lake.bronze), "arr_flights"),
        ("silver", read_silver(spark, lake.silver), "arr_flights"),
        (
            "gold",
            gold.read_gold(spark, lake.gold, "airline_performance"),
            "total_flights",
        ),
    ]
    return union_by_name(
        df.agg(
            F.lit(layer).alias("layer"),
            F.count("*").alias("row_count"),
            audit.sum_or_zero(flights_col).alias("total_flights"),
        )
        for layer, df, flights_col in layers
    )


def silver_partition_overwrite(
    spark: SparkSession,
    data_dir: str,
    loaded_until: date = date(2021, 5, 1),
    rewrite_from: int = 2021,
) -> DataFrame:
    """Compare partition overwrite with full refresh when rewriting Silver's recent years."""
    silver = silver_of(spark, data_dir)
    root = create_scratch_folder(spark, "overwrite")

    def run_overwrite(write_mode: str) -> DataFrame:
        folder = f"{root}/{write_mode}"
        full_refresh = write_mode == "full"
        write_silver(silver.filter(ingested_before(loaded_until)), folder, full_refresh)
        write_silver(silver.filter(F.col("year") >= rewrite_from), folder, full_refresh)
        by_year = audit.control_totals(read_silver(spark, folder), ["year"])
        return with_labels(by_year, write_mode=write_mode)

    return union_by_name(
        run_concurrently(
            spark, [partial(run_overwrite, "years"), partial(run_overwrite, "full")]
        )
    )


def silver_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Bronze rows kept and removed during cleaning, by reason."""
    return audit.audit_row_counts(tables.monthly_delays(spark, data_dir))


def layer_readback_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Bronze and Silver, then report the columns, types and null counts in their files."""
    lake = create_scratch_lake(spark)
    write_table(tables.monthly_delays(spark, data_dir), lake.bronze)
    medallion.run(lake, silver=True, spark=spark)
    layers = [
        ("bronze", lake.bronze, BRONZE_SCHEMA),
        ("silver", lake.silver, SILVER_SCHEMA),
    ]
    return union_by_name(
        with_labels(
            audit.audit_columns(read_with_inferred_schema(spark, folder, schema)),
            layer=layer,
        )
        for layer, folder, schema in layers
    )


def layer_reconciliation(
    spark: SparkSession,
    data_dir: str,
    gold_built_on: date = date(2021, 1, 1),
    silver_built_on: date = date(2023, 1, 1),
) -> DataFrame:
    """Build Gold, refresh only Silver at a later cutoff, and report stale layers by year."""
    bronze = tables.monthly_delays(spark, data_dir)
    lake = create_scratch_lake(spark)
    build_silver(
        bronze.filter(ingested_before(gold_built_on)), lake.silver, full_refresh=True
    )
    gold.write_gold(
        gold.yearly_trends(read_silver(spark, lake.silver)), lake.gold, "yearly_trends"
    )
    build_silver(
        bronze.filter(ingested_before(silver_built_on)), lake.silver, full_refresh=True
    )
    trends = gold.read_gold(spark, lake.gold, "yearly_trends")
    return audit.reconcile_layers(bronze, read_silver(spark, lake.silver), trends)


def silver_view_severity_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the Silver SQL view for a yearly breakdown by severity and dominant cause."""
    return query_silver(silver_of(spark, data_dir), SEVERITY_BY_CAUSE_SQL)


def top_worst_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 major airports with the highest average delay."""
    return leaderboards.worst_airports(
        gold.airport_rankings(silver_of(spark, data_dir))
    )


def top_best_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 10 major airports with the lowest average delay."""
    return leaderboards.best_airports(gold.airport_rankings(silver_of(spark, data_dir)))


def top_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 21 airlines with the lowest average delay."""
    return leaderboards.best_airlines(
        gold.airline_performance(silver_of(spark, data_dir))
    )


def top_airlines_by_delay_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delay cause shares of the 21 airlines with the most delay minutes."""
    return leaderboards.most_delay_minutes(
        gold.delay_causes(silver_of(spark, data_dir))
    )


def yearly_trend_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first 11 rows of the yearly trends table."""
    return leaderboards.first_years(gold.yearly_trends(silver_of(spark, data_dir)))


def top_delayed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five Silver records with the highest delay per flight."""
    return leaderboards.most_delayed_records(silver_of(spark, data_dir))
