import pytest

from onblock.analytics import duckdb_sql as sql
from onblock.analytics import queries
from tests.helpers import assert_same_rows

SQL_BY_QUERY = {
    queries.silver_lookup_enrich: sql.RECORDS_WITH_LOOKUPS,
    queries.record_delay_percentile_rank: sql.RECORD_RANKS,
    queries.headline_findings: sql.HEADLINES,
    queries.kpi_subtotals: sql.KPI_SUBTOTALS,
    queries.cause_totals_by_year: sql.CAUSE_TOTALS,
    queries.measured_cause_shares: sql.MEASURED_CAUSE_SHARES,
    queries.weighted_airline_performance: sql.WEIGHTED_RANKING,
    queries.airline_rank_by_year: sql.RANKING_BY_YEAR,
    queries.airline_monthly_trends: sql.AIRLINE_MONTHS,
    queries.worst_airports_per_airline: sql.TOP_DELAY_AIRPORTS,
    queries.airline_vs_airport_peers: sql.AIRPORT_PEER_COMPARISON,
    queries.delay_change_drivers: sql.CHANGE_BY_AIRLINE,
    queries.current_name_airline_performance: sql.RANKING_BY_NORMALIZED_CARRIER,
    queries.merged_airline_performance: sql.RANKING_AFTER_MERGERS,
    queries.region_airport_rankings: sql.RANKING_BY_REGION,
    queries.airport_yearly_trends: sql.AIRPORT_YEARS,
    queries.airport_seasonality: sql.SEASONALITY,
    queries.traffic_recovery: sql.TRAFFIC_RECOVERY,
    queries.rolling_year_delay: sql.TRAILING_YEAR,
    queries.chronic_delay_streaks: sql.HIGH_DELAY_STREAKS,
    queries.severity_transitions: sql.BAND_TRANSITIONS,
    queries.delay_outliers: sql.OUTLIER_MONTHS,
    queries.knock_on_root_causes: sql.DELAY_ROOT_CAUSES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, dataset, query):
    assert_same_rows(query(spark, dataset.folder), dataset.sql(SQL_BY_QUERY[query]))
