import pytest

from onblock.plans import duckdb_sql as batch_sql
from onblock.streaming import duckdb_sql as sql
from onblock.streaming import queries
from tests.helpers import assert_same_rows

SQL_BY_QUERY = {
    queries.stream_bronze_ingest: sql.BRONZE_BY_FILE,
    queries.stream_silver_enrich: batch_sql.ENRICHED_RECORDS,
    queries.stream_airline_performance: batch_sql.AIRLINE_PERFORMANCE,
    queries.stream_revision_upsert: sql.REVISED_RECORDS,
    queries.stream_arrival_intake: sql.INTAKE_STATUSES,
    queries.stream_monthly_totals: sql.MONTHLY_RECORDS,
    queries.stream_hourly_airport_delays: sql.AIRPORT_HOURS,
    queries.stream_airline_delay_alerts: sql.AIRLINE_ALERTS,
    queries.stream_delay_vs_baseline: sql.AIRPORT_DAYS,
    queries.stream_disruption_episodes: sql.DISRUPTION_EPISODES,
    queries.stream_inbound_delay_match: sql.DELAY_PAIRS,
    queries.stream_airport_status_board: sql.STATUS_BOARD,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_final_stream_output_matches_batch_result(spark, dataset, query):
    assert_same_rows(query(spark, dataset.folder), dataset.sql(SQL_BY_QUERY[query]))
