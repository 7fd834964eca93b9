"""Predict one month ahead whether a service will reach the High or Severe delay band.

Features are derived from the monthly ``margin``: log delay minus the log-scale High threshold.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onblock.analytics.cells import (
    log_delay,
    aggregate_flights_by_month,
    month_range_window,
)
from onblock.functions.columns import alias_columns
from onblock.functions.kpis import HIGH_DELAY_THRESHOLD
from onblock.functions.numbers import zero_if_null
from onblock.models.logistic import fit_and_score
from onblock.operators.joins import as_lookup
from onblock.schema import RECORD_KEY, SERVICE_KEY
from onblock.sources.scratch import materialize

# Fallback margin when there is no history; equivalent to a delay of about 12 minutes.
DEFAULT_MARGIN = -0.5


def predict_high_delay(silver: DataFrame, year: int) -> DataFrame:
    """Train on the years before ``year`` and score each of its months with ``high_probability``."""
    examples = build_monthly_examples(silver.filter(F.col("year") <= year))
    is_training = F.col("year") < year
    return fit_and_score(
        examples, RECORD_KEY, "is_high", is_training, "high_probability"
    )


def build_monthly_examples(silver: DataFrame) -> DataFrame:
    """Build one row per service and month with ``is_high`` and features from prior months only."""
    monthly_df = materialize(
        aggregate_flights_by_month(silver, SERVICE_KEY).select(
            *RECORD_KEY,
            "month_no",
            "flights",
            (log_delay() - math.log1p(HIGH_DELAY_THRESHOLD)).alias("margin"),
            (F.col("delay") >= HIGH_DELAY_THRESHOLD).alias("is_high"),
        )
    )
    window_3m = month_range_window(SERVICE_KEY, -3, -1)
    window_24m = month_range_window(SERVICE_KEY, -24, -1)
    rolling_features = {
        "last_quarter": F.avg("margin").over(window_3m),
        "recent_flights": F.avg("flights").over(window_3m),
        "last_two_years": F.avg("margin").over(window_24m),
        "high_share": F.avg(F.col("is_high").cast("int")).over(window_24m),
    }
    return (
        monthly_df.withColumns(rolling_features)
        .join(_group_history_features(monthly_df, "airport"), ["airport", "month_no"])
        .join(
            as_lookup(_group_history_features(monthly_df, "carrier")),
            ["carrier", "month_no"],
        )
        .select(*RECORD_KEY, "is_high", *alias_columns(_feature_columns()))
    )


def _feature_columns() -> dict[str, Column]:
    """Return the feature columns, imputing missing service history from the airport or airline."""
    baseline_margin = F.coalesce(
        "last_two_years", "airport_year", "carrier_year", F.lit(DEFAULT_MARGIN)
    )
    margin_columns = [
        "last_quarter",
        "carrier_month",
        "carrier_year",
        "airport_month",
        "airport_year",
    ]
    return {
        "usual": baseline_margin,
        **{name: F.coalesce(name, baseline_margin) for name in margin_columns},
        **{
            name: zero_if_null(name)
            for name in ("high_share", "carrier_season", "airport_season")
        },
        "is_new": F.isnull("last_two_years"),
        # Mean delay has higher sampling variance in months with fewer flights.
        "volatility": zero_if_null(1 / F.sqrt(1 + F.col("recent_flights"))),
    }


def _group_history_features(monthly_df: DataFrame, group_key: str) -> DataFrame:
    """Compute each group's trailing 1- and 12-month mean margin and past monthly seasonality."""
    calendar_month_window = Window.partitionBy(group_key, "month").orderBy("year")
    prior_years_window = calendar_month_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    seasonal_deviation = F.col("margin") - F.col(f"{group_key}_year")
    return (
        monthly_df.groupBy(group_key, "year", "month", "month_no")
        .agg(F.avg("margin").alias("margin"))
        .withColumn(
            f"{group_key}_month",
            F.avg("margin").over(month_range_window([group_key], -1, -1)),
        )
        .withColumn(
            f"{group_key}_year",
            F.avg("margin").over(month_range_window([group_key], -12, -1)),
        )
        .withColumn(
            f"{group_key}_season", F.avg(seasonal_deviation).over(prior_years_window)
        )
        .drop("year", "month", "margin")
    )
