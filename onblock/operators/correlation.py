"""Pearson correlations between many columns, using pairwise-complete observations."""

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onblock.functions.numbers import ratio, zero_if_null
from onblock.schema import DOUBLE, STRING, build_schema

_PAIR_COLUMNS = ("column_a", "column_b")
_MOMENTS = ("n", "mean_a", "mean_b", "squares_a", "squares_b", "products")
_PARTIAL_MOMENTS_SCHEMA = build_schema(
    **dict.fromkeys(_PAIR_COLUMNS, STRING), **dict.fromkeys(_MOMENTS, DOUBLE)
)

Batches = Iterator[pa.RecordBatch]


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` and ``correlation`` for each pair of ``columns``, skipping nulls and NaNs.

    The correlation is null where either column is constant. One ``corr`` per pair would exceed
    codegen limits, so each task computes centred moments with matrix products and emits one row
    per pair. Spark then merges these partial aggregates.
    """
    numeric_df = df.select(*(F.col(column).cast("double") for column in columns))
    partial_moments = numeric_df.mapInArrow(
        _make_partial_moments_fn(list(columns)), _PARTIAL_MOMENTS_SCHEMA
    )
    # Placeholder rows with null moments keep pairs that have no observations in the result.
    pairs = pa.Table.from_pylist(
        [dict(zip(_PAIR_COLUMNS, pair)) for pair in combinations(columns, 2)]
    )
    placeholders = df.sparkSession.createDataFrame(pairs)
    # Subtract one partial mean from all of them, so a constant column's variance is exactly 0.
    pair_window = Window.partitionBy(*_PAIR_COLUMNS)
    shifted = partial_moments.unionByName(
        placeholders, allowMissingColumns=True
    ).withColumns(
        {
            mean_col: F.col(mean_col) - F.max_by(mean_col, "n").over(pair_window)
            for mean_col in ("mean_a", "mean_b")
        }
    )
    norm_a = F.sqrt(_pooled_comoment("squares_a", "mean_a", "mean_a"))
    norm_b = F.sqrt(_pooled_comoment("squares_b", "mean_b", "mean_b"))
    return shifted.groupBy(*_PAIR_COLUMNS).agg(
        zero_if_null(F.sum("n")).cast("bigint").alias("row_count"),
        ratio(_pooled_comoment("products", "mean_a", "mean_b"), norm_a * norm_b).alias(
            "correlation"
        ),
    )


def _pooled_comoment(comoment_col: str, mean_x_col: str, mean_y_col: str) -> Column:
    """Return the overall co-moment as the sum of its within-task and between-task components."""
    n = F.col("n")
    x = F.col(mean_x_col)
    y = F.col(mean_y_col)
    between_tasks = F.sum(n * x * y) - F.sum(n * x) * F.sum(n * y) / F.sum(n)
    return F.sum(comoment_col) + between_tasks


def _make_partial_moments_fn(columns: list[str]) -> Callable[[Batches], Batches]:
    """Build the ``mapInArrow`` function as a closure, so executors need not import this package."""
    indices_a, indices_b = np.triu_indices(len(columns), 1)

    def compute_moments(
        values: np.ndarray, a: np.ndarray | int, b: np.ndarray | int
    ) -> np.ndarray:
        offsets = values - values[:, :1]
        mean_offsets = offsets.mean(axis=1)
        centred = offsets - mean_offsets[:, None]
        means = values[:, 0] + mean_offsets
        comoments = centred @ centred.T
        n = np.full(np.shape(a), values.shape[1])
        return np.array(
            [n, means[a], means[b], comoments[a, a], comoments[b, b], comoments[a, b]]
        )

    def merge_moments(acc: np.ndarray, other: np.ndarray) -> None:
        weight = other[0] / (acc[0] + other[0])
        delta_a, delta_b = other[1:3] - acc[1:3]
        acc[3:] += other[3:] + acc[0] * weight * np.array(
            [delta_a**2, delta_b**2, delta_a * delta_b]
        )
        acc[:3] += [other[0], weight * delta_a, weight * delta_b]

    def aggregate_partition(batches: Batches) -> Batches:
        moments = np.zeros((len(_MOMENTS), len(indices_a)))
        for batch in batches:
            values = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            is_valid = ~np.isnan(values)
            is_complete = is_valid.all(axis=0)
            if is_complete.any():
                merge_moments(
                    moments,
                    compute_moments(values[:, is_complete], indices_a, indices_b),
                )
            incomplete_values = values[:, ~is_complete]
            is_valid = is_valid[:, ~is_complete]
            for pair_index, (a, b) in enumerate(zip(indices_a, indices_b)):
                if (both_valid := is_valid[a] & is_valid[b]).any():
                    merge_moments(
                        moments[:, pair_index],
                        compute_moments(incomplete_values[[a, b]][:, both_valid], 0, 1),
                    )
        names = np.array(columns)
        has_rows = moments[0] > 0
        labels = [
            pa.array(names[indices[has_rows]].tolist(), pa.string())
            for indices in (indices_a, indices_b)
        ]
        yield pa.record_batch(
            [*labels, *moments[:, has_rows]], names=[*_PAIR_COLUMNS, *_MOMENTS]
        )

    return aggregate_partition
