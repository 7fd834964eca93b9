"""Top-N reports for display, built from the Gold and Silver tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onblock.operators.ranking import top_n
from onblock.schema import AIRLINE_COLUMNS, AIRPORT_COLUMNS

_AVERAGES = ("avg_delay_per_flight", "avg_on_time_pct")


def best_airlines(airline_performance: DataFrame, limit: int = 21) -> DataFrame:
    """Return the airlines with the lowest average delay per flight."""
    metrics = [*_AVERAGES, "avg_cancellation_rate", "total_flights"]
    columns = ["performance_rank", "carrier_name", *metrics]
    return top_n(
        airline_performance, limit, ["performance_rank", *AIRLINE_COLUMNS], columns
    )


def most_delay_minutes(delay_causes: DataFrame, limit: int = 21) -> DataFrame:
    """Return the cause breakdown for the airlines with the most delay minutes."""
    order_by = [F.desc("total_delay_mins"), "carrier_name"]
    return top_n(delay_causes, limit, order_by, delay_causes.columns)


def worst_airports(airport_rankings: DataFrame, limit: int = 20) -> DataFrame:
    """Return the major airports with the highest average delay."""
    columns = ["delay_rank", *AIRPORT_COLUMNS, *_AVERAGES, "total_flights"]
    return top_n(airport_rankings, limit, ["delay_rank", *AIRPORT_COLUMNS], columns)


def best_airports(airport_rankings: DataFrame, limit: int = 10) -> DataFrame:
    """Return the major airports with the lowest average delay. Rank 1 still means most delayed."""
    columns = ["delay_rank", *AIRPORT_COLUMNS, *_AVERAGES]
    return top_n(
        airport_rankings, limit, [F.desc("delay_rank"), *AIRPORT_COLUMNS], columns
    )


def first_years(yearly_trends: DataFrame, limit: int = 11) -> DataFrame:
    """Return the earliest years of the yearly trends table."""
    columns = [
        "year",
        "total_flights",
        *_AVERAGES,
        "yoy_delay_change_pct",
        "yoy_on_time_change",
    ]
    return top_n(yearly_trends, limit, ["year"], columns)


def most_delayed_records(silver: DataFrame, limit: int = 5) -> DataFrame:
    """Return the records with the highest delay per flight, useful for spotting formula errors."""
    columns = [
        "carrier_name",
        "airport",
        "month",
        "arr_flights",
        "avg_delay_per_flight",
        "delay_category",
        "dominant_cause",
        "pct_carrier_delay",
        "pct_weather_delay",
        "pct_late_aircraft_delay",
    ]
    return top_n(silver, limit, [F.desc("avg_delay_per_flight"), *columns], columns)


def gold_previews(gold: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return all top-N reports for the four Gold tables, keyed by title."""
    return {
        "Most punctual airlines": best_airlines(gold["airline_performance"]),
        "Where the delay minutes come from": most_delay_minutes(gold["delay_causes"]),
        "Most delayed airports": worst_airports(gold["airport_rankings"]),
        "Least delayed airports": best_airports(gold["airport_rankings"]),
        "Year by year": first_years(gold["yearly_trends"]),
    }
