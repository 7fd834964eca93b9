"""Learn expected metric bounds from historical loads and validate new loads against them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onblock.functions.columns import alias_columns, is_true
from onblock.functions.numbers import null_if_nan
from onblock.operators.joins import broadcast_if_small
from onblock.quality.rules import error_rules
from onblock.schema import (
    BOOLEAN,
    DOUBLE,
    DIMENSION_COLUMNS,
    MEASURES,
    STRING,
    TIMESTAMP,
    build_schema,
)
from onblock.sources.scratch import materialize
from onblock.sources.versioned import VersionedTable

ALL_COLUMNS = "*"
CHECK_KEY = ("column_name", "metric")

BOUNDS_SCHEMA = build_schema(
    column_name=STRING, metric=STRING, lower_bound=DOUBLE, upper_bound=DOUBLE
)
CHECK_RESULTS_SCHEMA = build_schema(
    ingested_at=TIMESTAMP,
    metric=STRING,
    column_name=STRING,
    observed=DOUBLE,
    lower_bound=DOUBLE,
    upper_bound=DOUBLE,
    passed=BOOLEAN,
)

# Fraction of historical loads in each tail that can be outliers without widening a bound.
OUTLIER_FRACTION = 0.05

# Minimum margin for a bound: relative to the metric's magnitude, or absolute for rates.
RELATIVE_MARGIN = 0.1
RATE_MARGIN = 0.01

# Outlier fraction and absolute margin used by `learn_tight_bounds`.
TRIM_FRACTION = 0.04
RANGE_MARGIN = 0.005

# A check that fails on more than this fraction of holdout loads is too noisy to recommend.
MAX_ALERT_RATE = 0.2

_MEASURE_METRICS = {"min": F.min, "mean": F.mean, "max": F.max}


def compute_load_metrics(bronze: DataFrame) -> DataFrame:
    """Compute one ``value`` per load, column and metric in a single aggregation.

    Each column has a ``null_rate`` (including NaN). Each measure also has a ``min``, ``mean`` and
    ``max``, which are null if it has no values. The load-level ``row_count`` and rule violation
    rates use the column name ``*``.
    """
    row_count = F.count("*")
    metrics = {f"{ALL_COLUMNS}:row_count": row_count}
    for rule, violation in error_rules().items():
        metrics[f"{ALL_COLUMNS}:{rule}_rate"] = F.count_if(violation) / row_count
    for dimension in DIMENSION_COLUMNS:
        metrics[f"{dimension}:null_rate"] = F.count_if(F.isnull(dimension)) / row_count
    for measure in MEASURES:
        value = null_if_nan(measure)
        metrics[f"{measure}:null_rate"] = F.count_if(value.isNull()) / row_count
        for metric, aggregate in _MEASURE_METRICS.items():
            metrics[f"{measure}:{metric}"] = aggregate(value)
    return (
        bronze.groupBy("ingested_at")
        .agg(*alias_columns(metrics))
        .unpivot("ingested_at", None, "check", "value")
        .select(
            "ingested_at",
            F.substring_index("check", ":", 1).alias("column_name"),
            F.substring_index("check", ":", -1).alias("metric"),
            "value",
        )
    )


def learn_bounds(metrics: DataFrame) -> DataFrame:
    """Learn each metric's bounds: its percentile range across loads, padded by that range's width.

    The lower bound is clamped at 0 if the low percentile is non-negative. A ``min`` has no upper
    bound and a ``max`` has no lower bound.
    """
    non_null_metrics = metrics.dropna(subset="value")
    percentiles = non_null_metrics.groupBy(*CHECK_KEY).agg(
        F.percentile_approx("value", OUTLIER_FRACTION).alias("low"),
        F.percentile_approx("value", 1 - OUTLIER_FRACTION).alias("high"),
        F.count("*").alias("loads_learned"),
    )
    low = F.col("low")
    high = F.col("high")
    metric = F.col("metric")
    is_rate = metric.endswith("_rate")
    magnitude = F.greatest(F.abs(low), F.abs(high))
    margin = F.greatest(
        high - low, F.when(is_rate, RATE_MARGIN).otherwise(RELATIVE_MARGIN * magnitude)
    )
    lower = F.greatest(low - margin, F.when(low >= 0, 0))
    upper = F.least(high + margin, F.when(is_rate, 1))
    return percentiles.select(
        *CHECK_KEY,
        F.when(metric != "max", lower).alias("lower_bound"),
        F.when(metric != "min", upper).alias("upper_bound"),
        "loads_learned",
    )


def learn_tight_bounds(metrics: DataFrame) -> DataFrame:
    """Learn tight two-sided bounds for the row count and each null rate, minimum and maximum.

    The bounds are a percentile range covering over 90% of the values, padded on each side by its
    width. A check with no values has null bounds.
    """
    low = F.percentile_approx("value", TRIM_FRACTION)
    high = F.percentile_approx("value", 1 - TRIM_FRACTION)
    margin = high - low + RANGE_MARGIN
    metric = F.col("metric")
    return (
        metrics.filter(metric.isin("row_count", "null_rate", "min", "max"))
        .groupBy(*CHECK_KEY)
        .agg(
            F.greatest(low - margin, F.when(low >= 0, 0)).alias("lower_bound"),
            F.least(high + margin, F.when(metric == "null_rate", 1)).alias(
                "upper_bound"
            ),
        )
    )


def check_loads(metrics: DataFrame, bounds: DataFrame) -> DataFrame:
    """Join each load's metrics to their bounds and add a ``passed`` flag."""
    # Safe to broadcast: there is one row per check, and the schema fixes the number of checks.
    broadcast_bounds = F.broadcast(
        bounds.select(*CHECK_KEY, "lower_bound", "upper_bound")
    )
    metrics_with_bounds = metrics.join(broadcast_bounds, list(CHECK_KEY))
    is_out_of_bounds = (F.col("value") < F.col("lower_bound")) | (
        F.col("value") > F.col("upper_bound")
    )
    return metrics_with_bounds.withColumn("passed", ~is_true(is_out_of_bounds))


def check_results_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Open the results table that `check_new_loads` appends to."""
    return VersionedTable(spark, folder, CHECK_RESULTS_SCHEMA)


def check_new_loads(
    bronze: DataFrame, bounds: DataFrame, results: VersionedTable
) -> None:
    """Validate the unchecked loads in ``bronze`` against ``bounds`` and append to ``results``."""
    checked_loads = broadcast_if_small(results.read().select("ingested_at").distinct())
    metrics = compute_load_metrics(bronze.join(checked_loads, "ingested_at", "anti"))
    results.append(check_loads(metrics, bounds).withColumnRenamed("value", "observed"))


def suggest_checks(bronze: DataFrame, training_fraction: float = 0.8) -> DataFrame:
    """Learn bounds from the earliest ``training_fraction`` of loads and backtest them on the rest.

    A check is ``recommended`` unless its holdout failure rate exceeds `MAX_ALERT_RATE`, which
    indicates metric drift.
    """
    check_window = Window.partitionBy(*CHECK_KEY).orderBy("ingested_at")
    non_null_metrics = compute_load_metrics(bronze).dropna(subset="value")
    metrics = materialize(
        non_null_metrics.withColumn("age", F.percent_rank().over(check_window))
    )
    is_training = F.col("age") <= training_fraction
    bounds = learn_bounds(metrics.filter(is_training))
    counts = {
        "later_loads": F.count("*"),
        "later_failures": F.count_if(~F.col("passed")),
    }
    backtest = (
        check_loads(metrics.filter(~is_training), bounds)
        .groupBy(*CHECK_KEY)
        .agg(*alias_columns(counts))
    )
    has_low_alert_rate = F.col("later_failures") <= MAX_ALERT_RATE * F.col(
        "later_loads"
    )
    candidates = bounds.join(backtest, list(CHECK_KEY), "left").fillna(0, list(counts))
    return candidates.withColumn("recommended", has_low_alert_rate)
