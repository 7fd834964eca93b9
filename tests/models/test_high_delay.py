from pyspark.sql import functions as F

from onblock.analytics.duckdb_sql import SERVICE_MONTHS
from onblock.functions.periods import year_month
from onblock.models.high_delay import build_monthly_examples
from onblock.models.queries import predict_high_delay_months
from onblock.plans.silver import silver_of
from tests.brute_force import area_under_roc
from tests.helpers import assert_same_rows, collect_tuples


def test_scores_every_month_and_meets_auc_threshold(spark, dataset, sample):
    expected_sql = f"""SELECT carrier, airport, year, month, delay >= 20 AS is_high
                   FROM {SERVICE_MONTHS} WHERE year = 2023"""

    predictions_df = predict_high_delay_months(spark, dataset.folder)

    scored_df = predictions_df.filter("high_probability BETWEEN 0 AND 1")
    assert_same_rows(scored_df.drop("high_probability"), dataset.sql(expected_sql))
    if dataset is sample:
        assert (
            area_under_roc(collect_tuples(scored_df, "is_high", "high_probability"))
            >= 0.75
        )


def test_features_do_not_leak_current_or_future_months(spark, awkward):
    silver_df = silver_of(spark, awkward.folder)
    factor = F.when(year_month() >= 202201, 50).otherwise(1)
    perturbed_df = silver_df.withColumns(
        {
            "arr_delay": F.col("arr_delay") * factor**2,
            "arr_flights": F.col("arr_flights") * factor,
        }
    )

    def build_features(df):
        return build_monthly_examples(df).filter(year_month() <= 202201).drop("is_high")

    assert_same_rows(build_features(perturbed_df), build_features(silver_df))
