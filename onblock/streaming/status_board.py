"""Maintain a live status per airport from its most recent flights, allowing out-of-order reports.

Each row of the board stores the flights it was computed from. Merging a batch into them gives the
same result for late, duplicate and replayed reports, so the board needs no other state.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from onblock.functions.columns import all_not_null
from onblock.functions.flights import late_minutes
from onblock.functions.kpis import severity
from onblock.operators.merges import merge_into
from onblock.schema import BIGINT, DOUBLE, STRING, TIMESTAMP, build_schema
from onblock.sources.versioned import VersionedTable
from onblock.streaming.sinks import foreach_batch

STATUS_BOARD_SCHEMA = build_schema(
    airport=STRING,
    latest_at=TIMESTAMP,
    flights=BIGINT,
    late_flights=BIGINT,
    avg_delay_per_flight=DOUBLE,
    delay_category=STRING,
    recent=ArrayType(
        build_schema(scheduled_at=TIMESTAMP, flight_id=BIGINT, minutes=BIGINT)
    ),
)


def maintain_board(
    arrivals: DataFrame, folder: str, recent_flights: int = 20
) -> DataStreamWriter:
    """Update the board per batch from each airport's latest ``recent_flights`` by scheduled time.

    Spark applies the top-N limit in every task before the shuffle, so hubs do not cause skew.
    """
    table = VersionedTable(arrivals.sparkSession, folder, STATUS_BOARD_SCHEMA)
    recency_window = Window.partitionBy("airport").orderBy(
        F.desc("scheduled_at"), F.desc("flight_id")
    )

    def merge_batch(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return (
            existing_df.select("airport", F.inline("recent"))
            .unionByName(batch_df)
            .distinct()
            .withColumn("place", F.row_number().over(recency_window))
            .filter(F.col("place") <= recent_flights)
            .groupBy("airport")
            .agg(
                F.max("scheduled_at").alias("latest_at"),
                F.count("*").alias("flights"),
                F.count_if(F.col("minutes") > 0).alias("late_flights"),
                F.avg("minutes").alias("avg_delay_per_flight"),
                severity(F.avg("minutes")).alias("delay_category"),
                F.collect_list(F.struct("scheduled_at", "flight_id", "minutes")).alias(
                    "recent"
                ),
            )
        )

    flights_df = arrivals.filter(all_not_null("airport", "scheduled_at")).select(
        "airport", "scheduled_at", "flight_id", late_minutes().alias("minutes")
    )
    return foreach_batch(flights_df, partial(merge_into, table, combine=merge_batch))


def read_status_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status of every airport as of the latest batch."""
    return VersionedTable(spark, folder, STATUS_BOARD_SCHEMA).read().drop("recent")
