from onblock.operators.rollup import aggregate_totals, aggregate_kpis, with_yoy_changes
from onblock.plans.silver import silver_of
from tests.helpers import collect_tuples
from tests.samples import make_record, silver, table


def compute_yoy_changes(spark, yearly_rows):
    yearly_df = table(
        spark,
        "year int, avg_delay_per_flight double, avg_on_time_pct double",
        yearly_rows,
    )
    return collect_tuples(with_yoy_changes(yearly_df), "year", "yoy_delay_change_pct")


def test_averages_weight_records_equally_regardless_of_flight_count(spark):
    silver_df = silver(
        spark, make_record(arr_flights=10.0), make_record(arr_flights=1200.0)
    )

    actual = collect_tuples(
        aggregate_kpis(silver_df, ["year"], "total_flights", "avg_delay_per_flight")
    )

    assert actual == [(2020, 1210, 60.5)]


def test_rollup_of_finer_grained_totals_matches_direct_aggregation(spark, sample):
    silver_df = silver_of(spark, sample.folder)

    rollup_df = aggregate_kpis(
        aggregate_totals(silver_df.repartition(5), ["year", "airport"]), ["year"]
    )

    assert collect_tuples(rollup_df) == collect_tuples(
        aggregate_kpis(silver_df, ["year"])
    )


def test_yoy_changes_use_rounded_averages(spark):
    delays = {2019: 13.07, 2020: 5.69, 2021: 10.86, 2022: 13.52, 2023: 15.02}

    actual = compute_yoy_changes(
        spark, [(year, delay, 80.0) for year, delay in delays.items()]
    )

    assert dict(actual) == {
        2019: None,
        2020: -56.47,
        2021: 90.86,
        2022: 24.49,
        2023: 11.09,
    }


def test_yoy_change_spans_missing_years_and_is_null_for_zero_baseline(spark):
    actual = compute_yoy_changes(
        spark, [(None, 4.0, 80.0), (2015, 0.0, 80.0), (2019, 8.0, 80.0)]
    )

    assert actual == [(None, None), (2015, -100), (2019, None)]
