"""Airport reports: regional rankings, yearly trends, seasonality and traffic recovery."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onblock.analytics.cells import (
    aggregate_flights,
    weighted_delay_over,
    aggregate_flights_by_month,
)
from onblock.functions.columns import all_not_null
from onblock.functions.numbers import percent, ratio, sum_where
from onblock.functions.periods import (
    is_valid_month,
    month_index,
    month_index_to_year_month,
)
from onblock.operators.joins import join_null_safe
from onblock.operators.ranking import dense_rank_distributed
from onblock.operators.rollup import (
    aggregate_totals,
    kpi_column,
    kpi_columns,
    aggregate_kpis,
    with_yoy_changes,
)
from onblock.plans.gold import MAJOR_AIRPORT_MIN_FLIGHTS
from onblock.schema import AIRPORT_COLUMNS
from onblock.sources.scratch import materialize


def rank_by_region(
    silver: DataFrame,
    airports: DataFrame,
    min_flights: float = MAJOR_AIRPORT_MIN_FLIGHTS,
) -> DataFrame:
    """Rank major airports within each region by average delay, highest first.

    Each airport appears once, under its current name. The regional average includes small airports.
    Airports with a null region are grouped together.
    """
    total_cols = ["flights", "row_count", "delay_hundredths"]
    airport_totals = aggregate_totals(
        silver.filter(F.isnotnull("airport")), ["airport"], total_cols
    )
    airport_lookup = airports.select(*AIRPORT_COLUMNS, "region_name")
    enriched = materialize(airport_totals.join(airport_lookup, "airport", "left"))
    region_averages = aggregate_totals(enriched, ["region_name"], total_cols).select(
        "region_name", kpi_column("avg_delay_per_flight").alias("region_avg_delay")
    )
    major_airports = enriched.filter(F.col("flights") >= min_flights).select(
        *airport_lookup.columns, *kpi_columns("total_flights", "avg_delay_per_flight")
    )
    ranked = dense_rank_distributed(
        major_airports, "rank_in_region", "avg_delay_per_flight", ["region_name"]
    )
    return join_null_safe(ranked, region_averages, ["region_name"]).select(
        *major_airports.columns, "region_avg_delay", "rank_in_region"
    )


def yearly_trends(silver: DataFrame) -> DataFrame:
    """Compute each airport's yearly averages and the change from its previous available year."""
    keys = ["airport", "year"]
    kpi_names = ["total_flights", "avg_delay_per_flight", "avg_on_time_pct"]
    yearly = aggregate_kpis(silver.filter(all_not_null(*keys)), keys, *kpi_names)
    return with_yoy_changes(yearly, within=["airport"])


def compute_seasonality(silver: DataFrame) -> DataFrame:
    """Compute each airport's delay by calendar month across all years.

    A ``seasonal_index`` above 1 means more delay than the airport's overall average.
    """
    airport_window = Window.partitionBy("airport")
    rank_window = airport_window.orderBy(F.desc("delay"), "month")
    return aggregate_flights(
        silver.filter(is_valid_month()), ["airport", "month"]
    ).select(
        "airport",
        "month",
        F.col("flights").alias("total_flights"),
        F.col("delay").alias("delay_per_flight"),
        percent("cancellations", "flights").alias("cancelled_pct"),
        ratio("delay", weighted_delay_over(airport_window)).alias("seasonal_index"),
        (F.row_number().over(rank_window) == 1).alias("is_peak"),
    )


def compute_traffic_recovery(
    silver: DataFrame, baseline_year: int = 2019, recovery_threshold: float = 0.9
) -> DataFrame:
    """Find each airport's traffic trough in the year after ``baseline_year`` and its recovery.

    Traffic is measured as a ratio to the same calendar month of the baseline year. Recovery is the
    first month after the trough in which that ratio reaches ``recovery_threshold``.
    """
    is_trough_year = F.col("year") == baseline_year + 1
    trough_expr = F.min(F.when(is_trough_year, F.struct("level", "month_no")))
    current_month = F.col("month_no")
    trough_month = F.col("trough.month_no")
    is_recovered = (current_month > trough_month) & (
        F.col("level") >= recovery_threshold
    )
    trough_index = F.max(trough_month)
    recovery_index = F.min(F.when(is_recovered, current_month))
    return (
        _compute_traffic_vs_baseline(silver, baseline_year)
        .withColumn("trough", trough_expr.over(Window.partitionBy("airport")))
        .groupBy("airport")
        .agg(
            sum_where(is_trough_year, "baseline").alias("baseline_flights"),
            month_index_to_year_month(trough_index).alias("trough_period"),
            F.max("trough.level").alias("trough_ratio"),
            month_index_to_year_month(recovery_index).alias("recovery_period"),
            (recovery_index - trough_index).alias("months_to_recover"),
        )
    )


def _compute_traffic_vs_baseline(silver: DataFrame, baseline_year: int) -> DataFrame:
    """Compute each later month's ``baseline`` flights and flights-to-baseline ratio (``level``).

    Missing months in the year after the baseline are filled in by reusing the baseline month's
    row with a level of zero.
    """
    month_window = Window.partitionBy("airport", "month")
    year, flights = F.col("year"), F.col("flights")
    is_baseline = year == baseline_year
    return (
        aggregate_flights_by_month(silver.filter(year >= baseline_year), ["airport"])
        .repartition("airport")
        .withColumn("baseline", F.max(F.when(is_baseline, flights)).over(month_window))
        .withColumn(
            "has_next_year", F.some(year == baseline_year + 1).over(month_window)
        )
        .filter(F.isnotnull("baseline") & ~(is_baseline & F.col("has_next_year")))
        .withColumn(
            "level", F.when(is_baseline, 0).otherwise(flights / F.col("baseline"))
        )
        .withColumn("year", F.greatest(year, F.lit(baseline_year + 1)))
        .select("airport", "year", month_index().alias("month_no"), "baseline", "level")
    )
