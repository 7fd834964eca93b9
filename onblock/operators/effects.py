"""Weighted least squares for a two-way fixed effects model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onblock.functions.columns import alias_columns
from onblock.functions.numbers import zero_if_null
from onblock.sources.scratch import cached, materialize_with_metrics

MAX_ITERATIONS = 500


def fit_two_way_effects(
    df: DataFrame, few: str, many: str, tolerance: float = 1e-3
) -> DataFrame:
    """Fit ``outcome = overall mean + effect of few + effect of many``, weighted by ``weight``.

    ``df`` has one row per combination of the two grouping columns, of which ``few`` has the lower
    cardinality. Returns ``dimension``, ``code``, ``weight``, mean ``outcome`` and ``effect`` for
    every value of either column. No group's mean residual exceeds ``tolerance``, and the effects of
    each dimension have a weighted mean of 0.

    Demeaning within ``many`` absorbs its effects. The effects of ``few`` are then solved by conjugate
    gradients, which, unlike alternating projections, converge quickly even when groups barely
    overlap. Each iteration is one pass over ``df``, and all vectors are held as DataFrames.
    """
    with cached(df.repartition(many).sortWithinPartitions(many)) as partitioned:
        group_stats, overall_means = materialize_with_metrics(
            partitioned.join(_solve_levels(partitioned, few, many, tolerance), few)
            .groupingSets([[few], [many]], few, many)
            .agg(
                (F.grouping(few) == 0).alias("is_few"),
                F.sum("weight").alias("weight"),
                _weighted_mean("outcome").alias("outcome"),
                _weighted_mean("level").alias("level"),
            ),
            outcome=zero_if_null(_weighted_mean("outcome")),
            level=zero_if_null(_weighted_mean("level")),
        )
    is_few = F.col("is_few")
    few_effect = F.col("level") - overall_means["level"]
    many_effect = F.col("outcome") - overall_means["outcome"] - few_effect
    return group_stats.select(
        F.when(is_few, few).otherwise(many).alias("dimension"),
        F.coalesce(few, many).alias("code"),
        "weight",
        "outcome",
        F.when(is_few, few_effect).otherwise(many_effect).alias("effect"),
    )


def _solve_levels(df: DataFrame, few: str, many: str, tolerance: float) -> DataFrame:
    """Solve for the ``level`` of each value of ``few``: its effect up to an additive constant."""
    residual = F.col("residual")
    direction = F.col("direction")
    response = F.col("response")
    mean_residual = residual / F.col("total")
    residual_aggs = {
        "size": F.sum(residual * mean_residual),
        "worst": F.max(F.abs(mean_residual)),
    }
    state, residual_metrics = materialize_with_metrics(
        _centre_within_groups(df, many, "outcome")
        .groupBy(few)
        .agg(F.sum("weight").alias("total"), F.sum("centred").alias("residual"))
        .withColumns({"level": F.lit(0.0), "direction": mean_residual}),
        **residual_aggs,
    )
    for _ in range(MAX_ITERATIONS):
        if (residual_metrics["worst"] or 0) <= tolerance:
            return state.select(few, "level")
        with_response, direction_metrics = materialize_with_metrics(
            _centre_within_groups(df.join(state, few), many, "direction")
            .groupBy(*state.columns)
            .agg(F.sum("centred").alias("response")),
            curvature=F.sum(direction * response),
        )
        step_size = residual_metrics["size"] / direction_metrics["curvature"]
        updated = with_response.withColumns(
            {
                "residual": residual - step_size * response,
                "level": F.col("level") + step_size * direction,
            }
        )
        previous_sq_norm = residual_metrics["size"]
        residual_metrics = updated.agg(*alias_columns(residual_aggs)).first()
        next_direction = (
            mean_residual + residual_metrics["size"] / previous_sq_norm * direction
        )
        state = updated.withColumn("direction", next_direction).drop("response")
    raise ArithmeticError(
        f"a mean residual of {residual_metrics['worst']:.1e} is left after {MAX_ITERATIONS} steps"
    )


def _centre_within_groups(df: DataFrame, many: str, value_col: str) -> DataFrame:
    """Add ``centred``: the weight times the value's deviation from its weighted mean within ``many``."""
    group_window = Window.partitionBy(many)
    weight = F.col("weight")
    group_mean = F.sum(weight * F.col(value_col)).over(group_window) / F.sum(
        weight
    ).over(group_window)
    return df.withColumn("centred", weight * (F.col(value_col) - group_mean))


def _weighted_mean(value_col: str) -> Column:
    return F.sum(F.col("weight") * F.col(value_col)) / F.sum("weight")
