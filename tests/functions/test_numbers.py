import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import functions as F

from onblock.functions.numbers import (
    floor_div,
    to_hundredths,
    mean_of_hundredths,
    ratio,
    round_to_hundredths,
)
from tests.helpers import collect_tuples
from tests.samples import NAN, table


def test_rounding_matches_decimal_half_up_at_and_near_ties(spark):
    ties = np.array(
        [
            (hundredths + 0.5) / 100
            for hundredths in [*range(-3000, 3000), 10**9, 10**13 + 7]
        ]
    )
    values = [*ties, *np.nextafter(ties, np.inf), *np.nextafter(ties, -np.inf)]
    df = table(spark, "x double", [(float(value),) for value in values])

    for value, actual in collect_tuples(
        df.withColumn("found", round_to_hundredths("x"))
    ):
        assert actual == float(
            Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )


def test_rounding_matches_spark_round_at_every_magnitude(spark):
    random_value = (F.rand(1) - 0.5) * F.pow(10, F.rand(2) * 24 - 6)
    edge_cases_df = table(
        spark, "x double", [(None,), (NAN,), (1e308,), (-math.inf,), (5e-324,)]
    )
    df = spark.range(100_000).select(random_value.alias("x")).union(edge_cases_df)

    assert df.filter(~round_to_hundredths("x").eqNullSafe(F.round("x", 2))).isEmpty()


def test_rounding_does_not_return_negative_zero(spark):
    [(rounded,)] = collect_tuples(
        table(spark, "x double", [(-0.001,)]).select(round_to_hundredths("x"))
    )

    assert math.copysign(1, rounded) == 1


def test_mean_of_hundredths_rounds_ties_away_from_zero(spark):
    df = table(
        spark, "sign int, x double", [(1, 1.0), (1, 1.01), (-1, -0.28), (-1, -0.29)]
    )
    mean = mean_of_hundredths(F.sum(to_hundredths("x")), F.count("*"))

    assert collect_tuples(df.groupBy("sign").agg(mean)) == [(-1, -0.29), (1, 1.01)]


def test_ratio_is_null_unless_denominator_is_positive(spark):
    denominators_df = table(spark, "whole double", [(None,), (-2.0,), (0.0,), (4.0,)])

    actual = collect_tuples(
        denominators_df.withColumn("ratio", ratio(F.lit(1), "whole"))
    )

    assert actual == [(None, None), (-2, None), (0, None), (4, 0.25)]


def test_floor_division_is_exact_for_negative_and_large_numbers(spark):
    numbers = [-13, -12, -1, 0, 11, 2**62 + 7]
    df = table(spark, "n bigint", [(n,) for n in numbers])

    actual = collect_tuples(df.withColumn("years", floor_div(F.col("n"), 12)))

    assert actual == [(n, n // 12) for n in numbers]
