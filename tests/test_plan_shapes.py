"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from onblock.analytics import queries as analytics
from onblock.maintenance.silver_loads import WATERMARK, is_after_watermark
from onblock.plans import queries as plans
from onblock.plans.silver import silver_of
from onblock.quality import queries as quality
from onblock.sources import tables
from onblock.sources.versioned import Snapshot
from tests.helpers import get_physical_plan, settings


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def test_silver_avoids_shuffle_and_pushes_down_filter(spark, sample):
    plan = get_physical_plan(silver_of(spark, sample.folder))

    assert "Exchange" not in plan
    assert "GreaterThan(arr_flights,0.0)" in plan


def test_silver_codegen_stays_below_jit_method_size_limit(spark, sample, capsys):
    silver_of(spark, sample.folder).sortWithinPartitions("year").explain("codegen")

    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_yearly_trend_preview_prunes_unused_columns(spark, sample):
    plan = get_physical_plan(plans.yearly_trend_preview(spark, sample.folder))

    assert (
        "struct<year:int,arr_flights:double,arr_del15:double,arr_delay:double>" in plan
    )


def test_approx_delay_percentiles_prunes_unused_columns(spark, sample):
    plan = get_physical_plan(analytics.approx_delay_percentiles(spark, sample.folder))

    assert "struct<carrier:string,arr_flights:double,arr_delay:double>" in plan


def test_incremental_load_pushes_down_watermark_filter(spark, sample):
    watermark_filter = is_after_watermark(Snapshot(marks={WATERMARK: 0}))

    plan = get_physical_plan(
        tables.monthly_delays(spark, sample.folder).filter(watermark_filter)
    )

    assert "GreaterThan(ingested_at," in plan


@pytest.mark.parametrize(
    "query",
    [
        plans.top_delayed_records,
        analytics.silver_lookup_enrich,
        analytics.record_delay_percentile_rank,
    ],
)
def test_records_are_not_shuffled(spark, sample, query):
    assert not re.search(
        r"\bExchange\b", get_physical_plan(query(spark, sample.folder))
    )


@pytest.mark.parametrize(
    "query",
    [
        plans.top_airlines,
        plans.silver_view_severity_by_cause,
        quality.csv_header_check,
        quality.label_history,
        quality.reporting_gaps,
        analytics.kpi_subtotals,
        analytics.airline_monthly_trends,
        analytics.airline_vs_airport_peers,
        analytics.delay_change_drivers,
        analytics.worst_airports_per_airline,
        analytics.traffic_recovery,
        analytics.rolling_year_delay,
        analytics.chronic_delay_streaks,
        analytics.severity_transitions,
        analytics.delay_outliers,
        analytics.approx_frequent_late_routes,
    ],
)
def test_input_is_scanned_once_and_aggregated_before_first_shuffle(
    spark, sample, query
):
    plan = get_physical_plan(query(spark, sample.folder))
    before_first_shuffle = plan.rpartition("Exchange ")[2]

    assert plan.count("FileScan") == 1
    assert "Aggregate" in before_first_shuffle
    assert "Window" not in before_first_shuffle


def test_worst_airports_per_airline_uses_partial_window_group_limit(spark, sample):
    plan = get_physical_plan(analytics.worst_airports_per_airline(spark, sample.folder))

    assert re.search(r"WindowGroupLimit .* Partial", plan)
