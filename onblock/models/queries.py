"""Entry points that run each model on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from onblock.models import (
    attribution,
    clusters,
    forecast,
    high_delay,
    late_arrivals,
    regimes,
)
from onblock.plans.silver import silver_of
from onblock.sources import tables


def airline_airport_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose delay minutes per flight into airline and airport effects."""
    return attribution.estimate_airline_and_airport_effects(silver_of(spark, data_dir))


def forecast_monthly_delay(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Forecast each service's monthly delay in ``year`` from prior years."""
    return forecast.forecast_year(silver_of(spark, data_dir), year)


def predict_high_delay_months(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Predict one month ahead which services are likely to reach the High or Severe band."""
    return high_delay.predict_high_delay(silver_of(spark, data_dir), year)


def predict_late_arrivals(
    spark: SparkSession, data_dir: str, learn_before: date = date(2024, 2, 2)
) -> DataFrame:
    """Predict one hour before scheduled arrival whether a flight will be late."""
    return late_arrivals.predict_lateness(
        tables.flight_arrivals(spark, data_dir), learn_before
    )


def cluster_airports_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into four clusters by each cause's share of their delay minutes."""
    return clusters.cluster_by_cause_mix(silver_of(spark, data_dir))


def detect_delay_regime_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the months in which an airport's delay shifted to a sustained new level."""
    return regimes.detect_level_shifts(silver_of(spark, data_dir))
