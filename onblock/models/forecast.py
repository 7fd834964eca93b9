"""A year-ahead forecast of every service's monthly delay per flight.

Monthly log delay is modelled as the network's level and seasonality plus airline, airport, service
and airport-seasonality effects. Recent years are weighted most, and effects with little history
are shrunk towards 0, so new services fall back to their airline and airport, or to the network if
those are unknown too. Fitting uses only aggregations: each aggregate holds a ``weight`` and a
weighted ``total``, whose ratio is a weighted mean.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onblock.analytics.cells import log_delay, aggregate_flights_by_month
from onblock.functions.columns import explode_rows, sum_columns
from onblock.functions.numbers import zero_if_null
from onblock.operators.joins import as_lookup
from onblock.schema import RECORD_KEY, SERVICE_KEY
from onblock.sources.scratch import materialize

# A year's weight is its distance from the forecast year raised to this power.
RECENCY_EXPONENT = -1.5

# A month with this many flights gets half the maximum volume weight.
HALF_WEIGHT_FLIGHTS = 30

# Weight of the zero-effect prior, in units of recent high-volume months.
PRIOR_WEIGHT = 2


def forecast_year(silver: DataFrame, year: int) -> DataFrame:
    """Forecast each service's monthly delay in ``year`` from prior years, alongside the actuals."""
    aggregated = aggregate_flights_by_month(
        silver.filter(F.col("year") <= year), SERVICE_KEY
    )
    monthly_df = materialize(aggregated.select(*RECORD_KEY, "flights", "delay"))
    actual = F.col("delay").alias("actual_delay")
    target_df = monthly_df.filter(F.col("year") == year).select(*RECORD_KEY, actual)
    return predict_months(target_df, monthly_df.filter(F.col("year") < year), year)


def predict_months(target_df: DataFrame, history: DataFrame, year: int) -> DataFrame:
    """Add ``predicted_delay`` in ``year`` to rows with a ``carrier``, ``airport`` and ``month``.

    ``history`` is the materialized output of `aggregate_flights_by_month` for prior years. If it
    is empty, so is the result.
    """
    recency = F.pow(year - F.col("year").cast("bigint"), RECENCY_EXPONENT)
    volume = F.col("flights") / (F.col("flights") + HALF_WEIGHT_FLIGHTS)
    weighted_history = history.select(
        *RECORD_KEY, log_delay().alias("log"), (recency * volume).alias("weight")
    )
    network = materialize(
        weighted_history.groupBy("year", "month").agg(*_weighted_sums(F.col("log")))
    )
    levels = as_lookup(network.select("year", "month", _weighted_mean().alias("level")))
    residuals = materialize(
        weighted_history.join(levels, ["year", "month"])
        .groupingSets([SERVICE_KEY, ["airport", "month"]], *SERVICE_KEY, "month")
        .agg(*_weighted_sums(F.col("log") - F.col("level")))
    )
    services = residuals.filter(F.isnull("month")).drop("month")
    airline_effects = as_lookup(
        _estimate_effects(services, "carrier", explained=F.lit(0))
    )
    airport_effects = _estimate_effects(
        services.join(airline_effects, "carrier"), "airport", F.col("carrier_effect")
    )
    seasonal_effects = residuals.filter(F.isnotnull("month")).select(
        "airport",
        "month",
        _shrunk_residual(_group_weighted_mean("airport")).alias("season_effect"),
    )

    main_effects = zero_if_null("carrier_effect") + zero_if_null("airport_effect")
    service_effect = zero_if_null(_shrunk_residual(main_effects))
    log_prediction = (
        F.col("outlook") + main_effects + service_effect + zero_if_null("season_effect")
    )
    return (
        target_df.join(as_lookup(_forecast_network_delay(network)), "month")
        .join(airline_effects, "carrier", "left")
        .join(airport_effects, "airport", "left")
        .join(seasonal_effects, ["airport", "month"], "left")
        .join(services, list(SERVICE_KEY), "left")
        .select(
            *target_df.columns,
            F.greatest(F.expm1(log_prediction), F.lit(0)).alias("predicted_delay"),
        )
    )


def _weighted_sums(value: Column) -> list[Column]:
    return [
        F.sum("weight").alias("weight"),
        F.sum(F.col("weight") * value).alias("total"),
    ]


def _weighted_mean() -> Column:
    return F.col("total") / F.col("weight")


def _group_weighted_mean(group_key: str) -> Column:
    window = Window.partitionBy(group_key)
    return F.sum("total").over(window) / F.sum("weight").over(window)


def _shrunk_residual(expected: Column) -> Column:
    """Return the weighted mean minus ``expected``, shrunk towards 0 when its weight is low."""
    return (
        (_weighted_mean() - expected)
        * F.col("weight")
        / (F.col("weight") + PRIOR_WEIGHT)
    )


def _estimate_effects(services: DataFrame, key: str, explained: Column) -> DataFrame:
    """Estimate each ``key`` value's effect from the residuals after subtracting ``explained``."""
    return (
        services.withColumn("total", F.col("total") - F.col("weight") * explained)
        .groupBy(key)
        .agg(*sum_columns(["weight", "total"]))
        .select(key, _shrunk_residual(F.lit(0)).alias(f"{key}_effect"))
    )


def _forecast_network_delay(network: DataFrame) -> DataFrame:
    """Forecast network log delay for all twelve months as recent level plus median seasonality."""
    level = F.sum("total") / F.sum("weight")

    def forecast_month(month: int) -> dict[str, Column]:
        seasonality = F.median(F.when(F.col("month") == month, F.col("swing")))
        return {"month": F.lit(month), "outlook": level + zero_if_null(seasonality)}

    return (
        network.withColumn("swing", _weighted_mean() - _group_weighted_mean("year"))
        .select(explode_rows(map(forecast_month, range(1, 13))))
        .filter(F.isnotnull("outlook"))
    )
