"""Propagation of late-aircraft delay across flights and airports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onblock.functions.kpis import dominant_cause
from onblock.operators.chains import resolve_roots
from onblock.operators.joins import join_salted
from onblock.operators.pagerank import weighted_pagerank
from onblock.schema import CAUSE_MINUTES


def find_delay_root_causes(arrivals: DataFrame) -> DataFrame:
    """Find the root flight and root cause for each flight delayed by its inbound aircraft.

    The root is the first upstream flight that did not itself inherit a delay from a known flight.
    If the inbound links form a cycle, there is no root and the root columns are null.
    """
    cause = F.when(F.greatest(*CAUSE_MINUTES) > 0, dominant_cause()).otherwise(
        "Unknown"
    )
    inbound = arrivals.select(
        F.col("flight_id").alias("root_flight_id"),
        F.col("airport").alias("root_airport"),
        cause.alias("root_cause"),
    )
    delayed = arrivals.filter(F.col("late_aircraft_delay") > 0).select(
        "flight_id",
        "late_aircraft_delay",
        F.col("inbound_flight_id").alias("root_flight_id"),
    )
    edges = join_salted(delayed.distinct(), inbound.distinct(), "root_flight_id")
    root_attributes = ["root_airport", "root_cause"]
    resolved = resolve_roots(edges, "flight_id", "root_flight_id", root_attributes)
    return resolved.select(
        *delayed.columns, F.col("hops").cast("int"), *root_attributes
    )


def compute_propagation_scores(arrivals: DataFrame) -> DataFrame:
    """Score airports by the late-aircraft delay they propagate, directly and indirectly.

    Runs PageRank over edges from arrival airport to origin, weighted by late-aircraft minutes.
    Sources of delay score high, especially if the receiving airports propagate it further.
    """
    edges = (
        arrivals.filter(
            (F.col("late_aircraft_delay") > 0) & (F.col("origin") != F.col("airport"))
        )
        .select("flight_id", "airport", "origin", "late_aircraft_delay")
        .distinct()
        .groupBy(F.col("airport").alias("source"), F.col("origin").alias("target"))
        .agg(F.sum("late_aircraft_delay").alias("weight"))
    )
    return weighted_pagerank(edges).select(
        F.col("node").alias("airport"),
        F.col("weight_in").alias("exported_mins"),
        F.col("weight_out").alias("imported_mins"),
        F.col("score").alias("spread_score"),
    )
