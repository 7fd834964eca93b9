import pytest

from onblock.maintenance import duckdb_sql as sql
from onblock.maintenance import queries
from tests.helpers import assert_same_rows, collect_tuples

SQL_BY_QUERY = {
    queries.incremental_silver_load: sql.SILVER_YEARS_BY_RUN,
    queries.incremental_gold_refresh: sql.AIRPORT_RANKINGS_BY_RUN,
    queries.gated_incremental_load: sql.LOAD_OUTCOMES_BY_RUN,
    queries.revisions_to_gold: sql.REVISED_GOLD_BY_RUN,
    queries.latest_record_dedup: sql.LATEST_RECORDS,
    queries.revision_upsert: sql.REVISED_ARCHIVE,
    queries.revision_impact: sql.REVISION_IMPACT,
    queries.revision_history: sql.VERSION_HISTORY,
    queries.gold_time_travel: sql.AIRLINE_RANKINGS_AS_OF,
    queries.gold_release_changes: sql.CHANGED_METRICS,
    queries.concurrent_load_and_backfill: sql.SILVER_YEARS_BY_COMMIT,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, dataset, query):
    assert_same_rows(query(spark, dataset.folder), dataset.sql(SQL_BY_QUERY[query]))


def test_compaction_preserves_rows_and_leaves_one_file_per_small_partition(
    spark, dataset
):
    report_df = queries.silver_compaction(spark, dataset.folder)

    assert_same_rows(
        report_df.drop("files_before", "files_after"), dataset.sql(sql.COMPACTED_YEARS)
    )
    file_counts = collect_tuples(report_df, "files_before", "files_after")
    assert all(before >= after == 1 for before, after in file_counts)
