import math
from bisect import bisect_left, bisect_right

import pytest

from onblock.analytics import estimates, queries
from onblock.plans.duckdb_sql import SILVER_ROWS
from onblock.plans.silver import silver_of
from onblock.sources import tables
from tests.helpers import assert_same_rows, collect_dicts, settings, collect_tuples
from tests.samples import make_record, silver


def test_percentiles_are_observed_values_within_rank_error(spark, dataset):
    sorted_delays_sql = "list_sort(list(arr_delay / arr_flights)) AS delays"
    exact_rows = dataset.rows(
        f"SELECT carrier, {sorted_delays_sql} FROM {SILVER_ROWS} GROUP BY carrier"
    )
    delays_by_carrier = {row["carrier"]: row["delays"] for row in exact_rows}

    for row in collect_dicts(queries.approx_delay_percentiles(spark, dataset.folder)):
        delays = delays_by_carrier.pop(row["carrier"])
        count = len(delays)
        assert row["row_count"] == count
        assert (row["min_delay"], row["max_delay"]) == (delays[0], delays[-1])
        for percentile in estimates.PERCENTILES:
            value = row[f"p{percentile}_delay"]
            ranks = range(
                bisect_left(delays, value) + 1, bisect_right(delays, value) + 1
            )
            assert (
                min(abs(rank - percentile / 100 * count) for rank in ranks)
                <= count / 1000 + 1
            )
    assert not delays_by_carrier


def test_percentiles_stay_accurate_when_input_exceeds_sketch_capacity(spark):
    records_df = spark.range(3_000_000).selectExpr(
        "'AA' AS carrier",
        "1D AS arr_flights",
        "double(id * 7919 % 3000000) AS arr_delay",
    )

    actual = collect_tuples(
        estimates.estimate_delay_percentiles(records_df),
        "p50_delay",
        "p90_delay",
        "p99_delay",
    )

    assert actual == [pytest.approx((1_500_000, 2_700_000, 2_970_000), abs=3000)]


def test_yearly_and_cumulative_coverage_are_within_five_percent(spark, dataset):
    keys_not_null = "year IS NOT NULL AND carrier IS NOT NULL AND airport IS NOT NULL"
    records = dataset.rows(
        f"SELECT year, carrier, airport FROM {SILVER_ROWS} WHERE {keys_not_null}"
    )

    def count_airports_and_services(rows):
        services = {(row["carrier"], row["airport"]) for row in rows}
        return len({airport for _, airport in services}), len(services)

    actual = collect_tuples(queries.approx_network_coverage(spark, dataset.folder))

    assert [year for year, *_ in actual] == sorted({row["year"] for row in records})
    for year, row_count, *estimated_counts in actual:
        year_rows = [row for row in records if row["year"] == year]
        cumulative_rows = [row for row in records if row["year"] <= year]
        assert row_count == len(year_rows)
        assert estimated_counts == pytest.approx(
            [
                *count_airports_and_services(year_rows),
                *count_airports_and_services(cumulative_rows),
            ],
            rel=0.05,
        )


def test_high_cardinality_sketches_merge_across_years_and_ignore_duplicates(spark):
    records_df = spark.range(300_000).selectExpr(
        "int(2020 + id DIV 100000) AS year",
        "string(id % 2) AS carrier",
        "string(id % 100000 DIV 2 + id DIV 100000 * 10000) AS airport",
    )

    def estimate_coverage(df):
        sketches_df = estimates.build_coverage_sketches(df)
        yearly_df = estimates.estimate_coverage_by_year(sketches_df).drop("row_count")
        return collect_tuples(
            estimates.estimate_coverage_between(sketches_df, 2021, 2022)
        ), collect_tuples(yearly_df)

    range_coverage, yearly_coverage = estimate_coverage(records_df.coalesce(1))

    assert range_coverage == [pytest.approx((60_000, 120_000), rel=0.05)]
    assert yearly_coverage[-1] == pytest.approx(
        (2022, 50_000, 100_000, 70_000, 140_000), rel=0.05
    )
    assert estimate_coverage(records_df.union(records_df).repartition(5)) == (
        range_coverage,
        yearly_coverage,
    )


def test_frequent_routes_include_all_common_routes_and_exclude_rare_routes(
    spark, dataset
):
    routes = dataset.rows(
        """SELECT origin, airport, count(DISTINCT flight_id) AS flights FROM flight_arrivals
           WHERE outcome = 'landed' AND arr_delay >= 15 AND origin || airport IS NOT NULL
           GROUP BY ALL"""
    )
    exact_counts = {(row["origin"], row["airport"]): row["flights"] for row in routes}
    expected_total = sum(exact_counts.values())

    actual = collect_tuples(queries.approx_frequent_late_routes(spark, dataset.folder))

    for origin, airport, estimated_count, actual_total in actual:
        exact_count = exact_counts.pop((origin, airport))
        assert actual_total == expected_total
        assert (
            exact_count >= expected_total / 1000 >= abs(estimated_count - exact_count)
        )
    assert all(
        exact_count < expected_total / 500 for exact_count in exact_counts.values()
    )


def test_frequent_routes_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    flights_df = spark.range(200_000).selectExpr(
        "id AS flight_id",
        "CASE WHEN id % 500 = 0 THEN 'often' WHEN id % 1250 = 1 THEN 'seldom' ELSE string(id) END"
        " AS origin",
        "'NOR' AS airport",
        "'landed' AS outcome",
        "15 AS arr_delay",
    )

    actual = collect_tuples(
        estimates.find_frequent_late_routes(flights_df), "origin", "late_flights"
    )

    assert actual == [("often", pytest.approx(400, abs=200))]


def test_sampled_yearly_delay_is_within_expected_error(spark, dataset):
    yearly_rows = dataset.rows(
        f"""SELECT year, count(*) AS size, avg(arr_delay / arr_flights) AS mean,
                   stddev_pop(arr_delay / arr_flights) AS spread FROM {SILVER_ROWS} GROUP BY year"""
    )
    stats_by_year = {row.pop("year"): row.values() for row in yearly_rows}

    for row in collect_dicts(queries.sampled_yearly_delay(spark, dataset.folder)):
        (population_size, mean, stddev), sample_size = (
            stats_by_year.pop(row["year"]),
            row["sample_rows"],
        )
        assert row["row_count"] == population_size
        assert (
            abs(sample_size - population_size / 10)
            <= 1.5 * math.sqrt(population_size) + 2
        )
        assert (row["estimated_delay"] is None) == (sample_size == 0)
        assert (row["standard_error"] is None) == (sample_size < 2)
        if sample_size >= 30:
            assert abs(row["estimated_delay"] - mean) <= 5 * stddev / math.sqrt(
                sample_size
            )
    assert not stats_by_year


def test_sample_depends_on_seed_but_not_on_input_partitioning(spark, sample):
    def draw_sample(seed):
        sampled_df = estimates.sample_deterministically(
            silver_of(spark, sample.folder), 0.1, seed
        )
        return collect_tuples(sampled_df, "carrier", "airport", "year", "month")

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        multi_partition_sample = draw_sample(1)

    assert multi_partition_sample == draw_sample(1) != draw_sample(2)


def test_sample_is_independent_of_file_layout(spark, awkward, folder):
    def draw_sample(data_dir):
        sampled_df = estimates.sample_deterministically(
            silver_of(spark, data_dir), 0.3, seed=1
        )
        return sampled_df.drop("processed_at")

    repartitioned_df = tables.monthly_delays(spark, awkward.folder).repartition(3)
    repartitioned_df.write.parquet(f"{folder}/monthly_delays.parquet")

    assert_same_rows(draw_sample(folder), draw_sample(awkward.folder))


def test_exact_duplicates_are_sampled_independently(spark, monkeypatch):
    duplicates_df = silver(spark, *[make_record()] * 1000)
    sample_size = estimates.sample_deterministically(duplicates_df, 0.5, seed=1).count()

    monkeypatch.setattr(estimates, "_COPIES_PER_RUN", 300)

    assert (
        430
        < sample_size
        == estimates.sample_deterministically(duplicates_df, 0.5, seed=1).count()
        < 570
    )
