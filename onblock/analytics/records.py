"""Record-level enrichment and ranking for Silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onblock.functions.columns import sum_columns
from onblock.operators.joins import as_lookup, broadcast_if_small, join_null_safe
from onblock.operators.ranking import value_positions
from onblock.sources.scratch import materialize

AIRPORT_ATTRIBUTES = ("city", "state_code", "region_name", "hub_class")


def with_lookups(
    records: DataFrame, airports: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Enrich records with airport location, hub class and airline type, keeping unmatched codes.

    The records are not shuffled as long as the lookup tables are small enough to broadcast.
    """
    airport_dim = airports.select(
        "airport", *AIRPORT_ATTRIBUTES, F.lit(True).alias("airport_known")
    )
    carrier_dim = carriers.select(
        "carrier", "carrier_type", F.lit(True).alias("carrier_known")
    )
    return (
        records.join(broadcast_if_small(airport_dim), "airport", "left")
        .join(broadcast_if_small(carrier_dim), "carrier", "left")
        .fillna(False, ["airport_known", "carrier_known"])
    )


def with_delay_ranks(silver: DataFrame) -> DataFrame:
    """Add each record's exact ``overall_rank``, ``airline_rank`` (worst first) and ``percentile``.

    Delays have two decimal places, so their histogram stays small regardless of row count. Ranks
    are computed on the histogram and joined back, which avoids sorting the records.
    """
    delay = "avg_delay_per_flight"
    rows_above = F.col("rows_above")
    total_rows = F.col("rows_in_all")
    histogram = materialize(
        silver.groupBy("carrier", delay).agg(F.count("*").alias("row_count"))
    )
    overall = value_positions(
        histogram.groupBy(delay).agg(*sum_columns(["row_count"])), delay
    ).select(
        delay,
        (rows_above + 1).alias("overall_rank"),
        (100 * (total_rows - rows_above) / total_rows).alias("percentile"),
    )
    by_airline = value_positions(histogram, delay, ["carrier"]).select(
        "carrier", delay, (rows_above + 1).alias("airline_rank")
    )
    return join_null_safe(
        silver, as_lookup(by_airline.join(overall, delay)), ["carrier", delay]
    )
