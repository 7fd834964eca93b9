import math
from statistics import fmean

import pytest

from onblock.analytics.duckdb_sql import SERVICE_MONTHS
from onblock.models.forecast import forecast_year
from onblock.models.queries import forecast_monthly_delay
from tests.helpers import assert_same_rows, collect_tuples
from tests.samples import make_record, silver


def test_forecast_is_finite_for_every_month(spark, dataset):
    expected_sql = f"""SELECT carrier, airport, year, month, delay AS actual_delay
                   FROM {SERVICE_MONTHS} WHERE year = 2023"""

    forecast_df = forecast_monthly_delay(spark, dataset.folder)

    assert_same_rows(forecast_df.drop("predicted_delay"), dataset.sql(expected_sql))
    assert all(
        0 <= delay < math.inf
        for (delay,) in collect_tuples(forecast_df, "predicted_delay")
    )


def test_forecast_outperforms_historical_mean_baseline(spark, sample):
    [baseline] = sample.rows(
        f"SELECT avg(delay) AS mean FROM {SERVICE_MONTHS} WHERE year < 2023"
    )

    forecast_df = forecast_monthly_delay(spark, sample.folder)

    monthly_delays = collect_tuples(forecast_df, "actual_delay", "predicted_delay")
    mae = fmean(abs(actual - predicted) for actual, predicted in monthly_delays)
    assert mae <= 0.9 * fmean(
        abs(actual - baseline["mean"]) for actual, _ in monthly_delays
    )


def test_extrapolates_constant_history_to_known_and_new_series_without_leakage(spark):
    history = [make_record(year=2022, month=month) for month in (1, 2)]
    cold_start_record = make_record(year=2023, month=7, carrier="BB", airport="SUD")

    forecast_df = forecast_year(
        silver(
            spark, *history, make_record(year=2023, arr_delay=9e6), cold_start_record
        ),
        2023,
    )

    assert collect_tuples(forecast_df, "predicted_delay") == [(pytest.approx(12),)] * 2


def test_forecast_is_empty_without_history(spark):
    assert forecast_year(silver(spark, make_record(year=2023)), 2023).isEmpty()
