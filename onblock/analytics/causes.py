"""Delay attribution based on the minutes reported for each cause."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onblock.functions.columns import explode_rows, row_sum, sum_columns
from onblock.functions.numbers import ratio, sum_where
from onblock.operators.ranking import rank_few
from onblock.schema import CAUSE_COUNTS, CAUSE_MINUTES, CAUSES


def aggregate_causes_by_year(silver: DataFrame) -> DataFrame:
    """Aggregate delay minutes, late flights and minutes per late flight by year and cause."""
    cause_rows = explode_rows(
        {
            "cause": F.lit(cause),
            "delay_mins": F.col(minutes_col),
            "late_flights": F.col(count_col),
        }
        for cause, minutes_col, count_col in zip(CAUSES, CAUSE_MINUTES, CAUSE_COUNTS)
    )
    yearly_total = F.sum("delay_mins").over(Window.partitionBy("year"))
    return (
        silver.groupBy("year")
        .agg(*sum_columns([*CAUSE_MINUTES, *CAUSE_COUNTS]))
        .select("year", cause_rows)
        .withColumn("mins_per_late_flight", ratio("delay_mins", "late_flights"))
        .withColumn("share_pct", ratio(100 * F.col("delay_mins"), yearly_total))
        .transform(rank_few, "cause_rank", F.desc("delay_mins"), within=["year"])
    )


def compute_cause_shares(silver: DataFrame) -> DataFrame:
    """Compute each cause's share of delay minutes, plus unattributed minutes, per airline name.

    Unlike in Gold, the security share comes from reported minutes and months without delay are
    excluded.
    """
    is_delayed = F.col("arr_delay") > 0
    total_mins = F.col("total_delay_mins")
    shares = [
        ratio(100 * F.col(f"{cause}_delay"), total_mins).alias(f"pct_{cause}")
        for cause in CAUSES
    ]
    return (
        silver.groupBy("carrier_name")
        .agg(
            F.count_if(~is_delayed).alias("rows_without_delay"),
            sum_where(is_delayed, "arr_delay").alias("total_delay_mins"),
            *(sum_where(is_delayed, column).alias(column) for column in CAUSE_MINUTES),
        )
        .select(
            "carrier_name",
            "rows_without_delay",
            total_mins,
            *shares,
            (total_mins - row_sum(CAUSE_MINUTES)).alias("unexplained_mins"),
        )
    )
