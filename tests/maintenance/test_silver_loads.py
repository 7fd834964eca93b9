from functools import partial

import pytest

from onblock.maintenance.silver_loads import (
    backfill,
    commit_backfill,
    load_new_rows,
    stage_backfill,
    stage_load,
)
from onblock.plans.silver import open_versioned_silver
from onblock.session import run_concurrently
from onblock.sources.commits import CommitConflict
from tests.helpers import collect_tuples
from tests.samples import bronze, make_record, utc

FIRST_LOAD = [
    make_record(year=year, ingested_at=utc(2021)) for year in (None, 2019, 2020)
]
SECOND_LOAD = [make_record(year=year, ingested_at=utc(2022)) for year in (2020, 2021)]
ALL_YEARS = [(None,), (2019,), (2020,), (2020,), (2021,)]


@pytest.fixture
def silver(spark, folder):
    table = open_versioned_silver(spark, folder)
    load_new_rows(table, bronze(spark, *FIRST_LOAD))
    return table


@pytest.fixture
def archive(spark):
    return bronze(spark, *FIRST_LOAD, *SECOND_LOAD)


def test_late_arriving_rows_change_only_their_partitions(silver, archive):
    before = silver.snapshot()

    after = load_new_rows(silver, archive)

    assert collect_tuples(silver.read(), "year") == ALL_YEARS
    assert after.changed_since(before) == {"2020", "2021"}
    assert load_new_rows(silver, archive) == after


def test_retrying_uncommitted_load_creates_no_duplicates(silver, archive):
    uncommitted_load = stage_load(silver, archive)

    load_new_rows(silver, archive)

    with pytest.raises(CommitConflict):
        silver.commit(uncommitted_load)
    assert collect_tuples(silver.read(), "year") == ALL_YEARS


def test_watermark_advances_when_all_rows_are_filtered_out(spark, silver, archive):
    load_new_rows(
        silver, bronze(spark, make_record(arr_flights=0.0, ingested_at=utc(2023)))
    )

    assert stage_load(silver, archive) is None


def test_backfill_retries_only_partitions_changed_by_concurrent_load(silver, archive):
    staged_backfill = stage_backfill(silver, archive, [2019, 2020])
    load_new_rows(silver, archive)

    report = commit_backfill(silver, archive, staged_backfill)

    assert report.redone_years == {2020}
    assert collect_tuples(silver.read(), "year") == ALL_YEARS


def test_load_and_backfill_can_run_concurrently(spark, silver, archive):
    writers = [
        partial(load_new_rows, silver, archive),
        partial(backfill, silver, archive, [2020]),
    ]

    run_concurrently(spark, writers)

    assert collect_tuples(silver.read(), "year") == ALL_YEARS


def test_rebalanced_load_writes_one_file_per_small_partition(spark, folder):
    silver = open_versioned_silver(spark, folder)

    load_new_rows(
        silver, bronze(spark, *FIRST_LOAD * 20).repartition(8), rebalance=True
    )

    assert (silver.read().count(), len(silver.read().inputFiles())) == (60, 3)
