from onblock.models.late_arrivals import build_flight_examples
from onblock.models.queries import predict_late_arrivals
from tests.brute_force import area_under_roc
from tests.helpers import assert_same_rows, collect_tuples
from tests.samples import make_arrivals_df, make_flight


def test_scores_every_holdout_arrival_and_meets_auc_threshold(spark, dataset, sample):
    expected_sql = """SELECT DISTINCT flight_id, arr_delay >= 15 AS is_late FROM flight_arrivals
                  WHERE outcome = 'landed' AND is_late IS NOT NULL
                    AND scheduled_at >= '2024-02-02'"""

    predictions_df = predict_late_arrivals(spark, dataset.folder)

    scored_df = predictions_df.filter("late_probability BETWEEN 0 AND 1")
    assert_same_rows(scored_df.drop("late_probability"), dataset.sql(expected_sql))
    if dataset is sample:
        assert (
            area_under_roc(collect_tuples(scored_df, "is_late", "late_probability"))
            >= 0.7
        )


def test_features_use_only_other_flights_reported_at_least_one_hour_earlier(spark):
    def collect_features(*other_flights, **overrides):
        arrivals_df = make_arrivals_df(
            spark,
            make_flight(2, due=10, inbound_flight_id=1, **overrides),
            *other_flights
        )
        return collect_tuples(
            build_flight_examples(arrivals_df).filter("flight_id = 2").drop("is_late")
        )

    baseline = collect_features()

    assert (
        collect_features(make_flight(1, due=8, lag=1.001), lag=-5, arr_delay=500)
        == baseline
    )
    assert collect_features(make_flight(1, due=8, lag=1)) != baseline
