import numpy as np
import pandas as pd
import pytest

from onblock.operators.correlation import pairwise_correlations
from tests.helpers import settings, collect_tuples


def test_matches_pandas_across_tasks_and_batches_with_missing_values_and_large_offsets(
    spark,
):
    rng = np.random.default_rng(1)
    trend = np.linspace(0, 5, 900)
    pdf = pd.DataFrame(
        {
            "far": 1e9 + trend + rng.normal(size=900),
            "opposed": np.where(
                rng.random(900) < 0.3, np.nan, -trend + rng.normal(size=900)
            ),
            "early": np.where(trend < 1, trend**2, np.nan),
            "flat": 0.1,
        }
    )
    expected = pdf.assign(far=pdf["far"] - 1e9).corr()

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        actual = collect_tuples(
            pairwise_correlations(spark.createDataFrame(pdf), list(pdf))
        )

    assert len(actual) == 6
    for col_a, col_b, row_count, correlation in actual:
        assert row_count == len(pdf[[col_a, col_b]].dropna())
        assert correlation == (
            None if col_b == "flat" else pytest.approx(expected[col_a][col_b], abs=1e-6)
        )
