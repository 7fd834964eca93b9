"""Attribute delay per flight to airline and airport effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onblock.analytics.cells import aggregate_flights
from onblock.operators.effects import fit_two_way_effects
from onblock.schema import SERVICE_KEY


def estimate_airline_and_airport_effects(silver: DataFrame) -> DataFrame:
    """Estimate the minutes each airline and airport adds to overall delay, all else being equal.

    ``raw_delay`` confounds the two: an airline looks worse if it serves delay-prone airports. The
    effects are fitted by flight-weighted least squares, which needs only one row per service.
    """
    services = aggregate_flights(silver, SERVICE_KEY).select(
        *SERVICE_KEY, F.col("flights").alias("weight"), F.col("delay").alias("outcome")
    )
    return fit_two_way_effects(
        services, few="carrier", many="airport"
    ).withColumnsRenamed({"weight": "total_flights", "outcome": "raw_delay"})
