import pytest

from onblock.plans import duckdb_sql as sql
from onblock.plans import queries
from tests.helpers import assert_same_rows, collect_tuples

SQL_BY_QUERY = {
    queries.bronze_ingest: sql.INGESTED_RECORDS,
    queries.silver_enrich: sql.ENRICHED_RECORDS,
    queries.gold_airline_performance: sql.AIRLINE_PERFORMANCE,
    queries.gold_delay_causes: sql.DELAY_CAUSES,
    queries.gold_airport_rankings: sql.AIRPORT_RANKINGS,
    queries.gold_yearly_trends: sql.YEARLY_TRENDS,
    queries.gold_build_all: sql.GOLD_MANIFEST,
    queries.gold_selected_years: sql.RECENT_AIRLINE_PERFORMANCE,
    queries.medallion_full_run: sql.GOLD_METRICS_OF_EXPORTS,
    queries.medallion_selected_stages: sql.LAYER_SIZES_BY_RUN,
    queries.silver_partition_overwrite: sql.YEARS_AFTER_OVERWRITE,
    queries.silver_row_accounting: sql.ROW_COUNT_AUDIT,
    queries.layer_readback_audit: sql.LAYER_COLUMNS,
    queries.layer_reconciliation: sql.RECONCILED_YEARS,
    queries.silver_view_severity_by_cause: sql.SEVERITY_BY_CAUSE,
    queries.top_worst_airports: sql.WORST_AIRPORTS,
    queries.top_best_airports: sql.BEST_AIRPORTS,
    queries.top_airlines: sql.BEST_AIRLINES,
    queries.top_airlines_by_delay_minutes: sql.MOST_DELAY_MINUTES,
    queries.yearly_trend_preview: sql.FIRST_YEARS,
    queries.top_delayed_records: sql.MOST_DELAYED_RECORDS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, dataset, query):
    assert_same_rows(query(spark, dataset.folder), dataset.sql(SQL_BY_QUERY[query]))


def test_reconciliation_detects_stale_years_in_silver_and_gold(spark, sample):
    statuses = collect_tuples(
        queries.layer_reconciliation(spark, sample.folder), "status"
    )

    assert set(statuses) == {("ok",), ("silver_differs",), ("gold_differs",)}
