import pytest

from onblock.quality import duckdb_sql as sql
from onblock.quality import queries
from tests.helpers import assert_same_rows

SQL_BY_QUERY = {
    queries.bronze_column_profile: sql.COLUMN_PROFILE,
    queries.missing_measure_patterns: sql.MISSING_PATTERNS,
    queries.measure_correlations: sql.MEASURE_CORRELATIONS,
    queries.csv_header_check: sql.HEADER_CHECKS,
    queries.csv_malformed_quarantine: sql.MALFORMED_LINES,
    queries.csv_load_by_header: sql.RECORDS_BY_HEADER,
    queries.quality_rule_report: sql.RULE_REPORT,
    queries.quality_quarantine: sql.QUARANTINED_RECORDS,
    queries.load_quality_gate: sql.LOAD_VALIDATION_RESULTS,
    queries.reporting_gaps: sql.UNREPORTED_MONTHS,
    queries.label_history: sql.NAMES_BY_CODE,
    queries.load_lateness_profile: sql.LOAD_LAG_DISTRIBUTION,
    queries.feed_report_lag: sql.REPORTING_LATENCY,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, dataset, query):
    assert_same_rows(query(spark, dataset.folder), dataset.sql(SQL_BY_QUERY[query]))
