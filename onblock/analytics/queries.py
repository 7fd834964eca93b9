"""Analytical queries, each run against a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from onblock.analytics import (
    airlines,
    airports,
    causes,
    dashboard,
    estimates,
    network,
    records,
    services,
)
from onblock.plans.silver import silver_of
from onblock.schema import RECORD_KEY, SERVICE_KEY
from onblock.sources import tables
from onblock.sources.parquet import overwrite_and_read
from onblock.sources.scratch import create_scratch_folder


def silver_lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich records with airport location, hub class and airline type, keeping unmatched codes."""
    enriched = records.with_lookups(
        silver_of(spark, data_dir),
        tables.airports(spark, data_dir),
        tables.carriers(spark, data_dir),
    )
    return enriched.select(
        "year",
        "month",
        *SERVICE_KEY,
        "arr_flights",
        "avg_delay_per_flight",
        *records.AIRPORT_ATTRIBUTES,
        "carrier_type",
        "airport_known",
        "carrier_known",
    )


def record_delay_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every record by delay per flight, overall and within its airline."""
    return records.with_delay_ranks(silver_of(spark, data_dir)).select(
        *RECORD_KEY,
        "avg_delay_per_flight",
        "overall_rank",
        "airline_rank",
        "percentile",
    )


def headline_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the best and worst airline and airport, the top delay cause and notable years."""
    return dashboard.compute_headlines(silver_of(spark, data_dir))


def kpi_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the six KPIs for every combination of airline, airport and year."""
    return dashboard.build_kpi_cube(silver_of(spark, data_dir))


def cause_totals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the five causes in each year by minutes, late flights and minutes per late flight."""
    return causes.aggregate_causes_by_year(silver_of(spark, data_dir))


def measured_cause_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's cause shares by reported minutes, with no inflated security share."""
    return causes.compute_cause_shares(silver_of(spark, data_dir))


def weighted_airline_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by flight-weighted delay and show the change from the unweighted rank."""
    return airlines.rank_by_weighted_delay(silver_of(spark, data_dir))


def airline_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines within each year and show year-over-year rank changes."""
    return airlines.rank_by_year(silver_of(spark, data_dir))


def airline_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline's monthly delay with the prior month, prior year and year to date."""
    return airlines.compute_monthly_trends(silver_of(spark, data_dir))


def worst_airports_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's top three airports by delay minutes."""
    return airlines.get_top_delay_airports(silver_of(spark, data_dir))


def airline_vs_airport_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline with its competitors at the same airports in the same months."""
    return airlines.compare_to_airport_peers(silver_of(spark, data_dir))


def delay_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each year's change in delay into airline performance and traffic mix effects."""
    return airlines.decompose_yearly_change(silver_of(spark, data_dir))


def current_name_airline_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each airline once under its current name, whereas Gold has a row per name variant."""
    return airlines.rank_by_normalized_carrier(silver_of(spark, data_dir))


def merged_airline_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank current airline groups, including the history of all airlines merged into them."""
    carriers = tables.carriers(spark, data_dir)
    return airlines.rank_after_mergers(silver_of(spark, data_dir), carriers)


def region_airport_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank major airports within their region and include the regional average delay."""
    return airports.rank_by_region(
        silver_of(spark, data_dir), tables.airports(spark, data_dir)
    )


def airport_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's yearly delay and on-time performance with year-over-year changes."""
    return airports.yearly_trends(silver_of(spark, data_dir))


def airport_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show in which calendar months each airport has the most delay and cancellations."""
    return airports.compute_seasonality(silver_of(spark, data_dir))


def traffic_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each airport's traffic fell in 2020 and when it neared its 2019 level."""
    return airports.compute_traffic_recovery(silver_of(spark, data_dir))


def rolling_year_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's delay and on-time performance over the trailing twelve months."""
    return services.compute_trailing_year_metrics(silver_of(spark, data_dir))


def chronic_delay_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services with high delays for three or more consecutive months."""
    return services.find_high_delay_streaks(silver_of(spark, data_dir))


def severity_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how often each airline's services change severity band from one month to the next."""
    return services.compute_band_transitions(silver_of(spark, data_dir))


def delay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months whose delay is an outlier for the service."""
    return services.find_outlier_months(silver_of(spark, data_dir))


def knock_on_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace late-aircraft delay through inbound flights to its root airport and cause."""
    return network.find_delay_root_causes(tables.flight_arrivals(spark, data_dir))


def airport_delay_spread_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by how much late-aircraft delay they propagate through the network."""
    return network.compute_propagation_scores(tables.flight_arrivals(spark, data_dir))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each airline's median, 90th and 99th percentile of delay per flight."""
    return estimates.estimate_delay_percentiles(silver_of(spark, data_dir))


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write yearly sketches and estimate active airports and services from the sketches alone."""
    folder = f"{create_scratch_folder(spark, 'coverage')}/summaries"
    sketches = overwrite_and_read(
        estimates.build_coverage_sketches(silver_of(spark, data_dir)), folder
    )
    return estimates.estimate_coverage_by_year(sketches)


def approx_frequent_late_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for the most late arrivals."""
    return estimates.find_frequent_late_routes(tables.flight_arrivals(spark, data_dir))


def sampled_yearly_delay(
    spark: SparkSession, data_dir: str, seed: int = 1, fraction: float = 0.1
) -> DataFrame:
    """Write a deterministic sample of Silver and estimate each year's average delay from it."""
    silver = silver_of(spark, data_dir)
    folder = f"{create_scratch_folder(spark, 'sample')}/silver"
    sample = overwrite_and_read(
        estimates.sample_deterministically(silver, fraction, seed), folder
    )
    return estimates.estimate_yearly_delay(silver, sample)
