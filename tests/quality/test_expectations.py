from collections import defaultdict

import pytest

from onblock.quality import queries
from onblock.quality.duckdb_sql import LOAD_METRICS
from onblock.quality.expectations import (
    check_loads,
    check_new_loads,
    check_results_table,
    learn_bounds,
    learn_tight_bounds,
    compute_load_metrics,
    suggest_checks,
)
from tests.helpers import collect_dicts, collect_tuples
from tests.samples import NAN, bronze, make_record, utc


def load(year, rows=20, **overrides):
    return [
        make_record(ingested_at=utc(year), arr_flights=90.0 + n, **overrides)
        for n in range(rows)
    ]


def test_learned_bounds_pass_normal_load_and_flag_anomalous_metrics(spark):
    baseline_records = [
        row for year in range(2000, 2010) for row in load(year, rows=19 + year % 3)
    ]
    new_records = [
        *load(2010),
        *load(2011, rows=10),
        *load(2012, airport_name=None, nas_ct=NAN),
        *load(2013, rows=19),
        make_record(ingested_at=utc(2013), arr_delay=2500.0),
    ]
    bounds = learn_bounds(compute_load_metrics(bronze(spark, *baseline_records)))

    failures_df = check_loads(
        compute_load_metrics(bronze(spark, *new_records)), bounds
    ).filter("NOT passed")

    assert collect_tuples(failures_df, "ingested_at", "column_name", "metric") == [
        (utc(2011), "*", "row_count"),
        (utc(2012), "airport_name", "null_rate"),
        (utc(2012), "nas_ct", "null_rate"),
        (utc(2013), "*", "minutes_mismatch_rate"),
        (utc(2013), "arr_delay", "max"),
    ]


def test_checks_on_drifting_metric_are_not_recommended(spark):
    records = [row for n in range(10) for row in load(2000 + n, arr_diverted=3.0**n)]

    rejected_df = suggest_checks(bronze(spark, *records)).filter("NOT recommended")

    assert set(collect_tuples(rejected_df, "column_name")) == {("arr_diverted",)}


def test_suggested_bounds_are_valid_ranges(spark, dataset, empty):
    checks = collect_dicts(queries.suggest_quality_rules(spark, dataset.folder))

    assert checks or dataset is empty
    for check in checks:
        metric = check["metric"]
        lower = check["lower_bound"]
        upper = check["upper_bound"]
        assert (lower is None, upper is None) == (metric == "max", metric == "min")
        assert None in (lower, upper) or lower <= upper
        assert check["later_failures"] <= check["later_loads"]


def test_new_loads_are_validated_against_tight_baseline_bounds(spark, dataset):
    baseline_metrics = defaultdict(list)
    new_metrics = {}
    for loaded_at, *check_key, value in map(dict.values, dataset.rows(LOAD_METRICS)):
        if loaded_at >= utc(2023):
            new_metrics[loaded_at, *check_key] = value
        elif value is not None:
            baseline_metrics[*check_key].append(value)

    results = collect_tuples(
        queries.apply_learned_quality_checks(spark, dataset.folder)
    )

    assert len(results) == len(new_metrics)
    for loaded_at, *check_key, observed, lower, upper, passed in results:
        values = baseline_metrics[*check_key]
        margin = max(values) - min(values) + 0.01
        assert observed == pytest.approx(new_metrics[loaded_at, *check_key])
        assert sum(lower <= value <= upper for value in values) >= 0.9 * len(values)
        assert min(values) - margin <= lower and upper <= max(values) + margin
        assert passed == (observed is None or lower <= observed <= upper)


def test_checks_without_values_pass_and_each_load_is_checked_once(spark, folder):
    bounds = learn_tight_bounds(
        compute_load_metrics(bronze(spark, *load(2000, nas_ct=None)))
    )
    results_table = check_results_table(spark, folder)

    for _ in range(2):
        check_new_loads(
            bronze(spark, *load(2001, weather_ct=NAN)), bounds, results_table
        )

    failed_checks = collect_tuples(
        results_table.read().filter("NOT passed"), "column_name", "metric"
    )
    assert failed_checks == [("nas_ct", "null_rate"), ("weather_ct", "null_rate")]
    assert results_table.read().count() == 52
