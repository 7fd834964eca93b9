from unittest.mock import patch

import pytest

from onblock.maintenance.propagation import propagate_changes
from onblock.maintenance.revisions import (
    merge_revisions,
    open_archive,
    apply_revisions_to_lake,
    open_revision_quarantine,
)
from onblock.plans.silver import open_versioned_silver
from onblock.schema import REVISIONS_SCHEMA
from onblock.sources.versioned import VersionedTable
from tests.helpers import stopped_before_commit_to, collect_tuples
from tests.samples import bronze, make_df, make_record, make_revision

REVISION_LOG = [
    make_revision(1, day=9, year=2020),
    make_revision(2, day=8, year=2020, change_type="delete"),
    make_revision(3, year=2021),
    make_revision(4, year=2021, change_type="delete"),
    make_revision(5, year=2024),
    *[make_revision(6, year=2019, change_type="restate")] * 2,
]
MERGED = [(2019, None), (2020, 1), (2024, 5)]


@pytest.fixture
def archive(spark, folder):
    table = open_archive(spark, f"{folder}/bronze")
    table.append(
        bronze(spark, *(make_record(year=year) for year in (2019, 2020, 2020, 2021)))
    )
    return table


@pytest.fixture
def unusable(spark, folder):
    return open_revision_quarantine(spark, f"{folder}/unusable")


def test_merge_is_idempotent_and_rewrites_only_revised_partitions(
    spark, archive, unusable
):
    before = archive.snapshot()

    for _ in range(2):
        merge_revisions(
            archive, make_df(spark, REVISIONS_SCHEMA, REVISION_LOG), unusable
        )

    assert collect_tuples(archive.read(), "year", "revision_id") == MERGED
    assert archive.snapshot().changed_since(before) == {"2020", "2021", "2024"}
    assert collect_tuples(unusable.read(), "revision_id") == [(6,)]


def test_failed_merge_can_be_retried(spark, archive, unusable):
    revisions_df = make_df(spark, REVISIONS_SCHEMA, REVISION_LOG)
    with patch.object(VersionedTable, "commit", side_effect=OSError), pytest.raises(
        OSError
    ):
        merge_revisions(archive, revisions_df, unusable)
    assert archive.read().count() == 4

    merge_revisions(archive, revisions_df, unusable)

    assert collect_tuples(archive.read(), "year", "revision_id") == MERGED


def test_revisions_propagate_to_gold_after_failures_and_stale_revisions_are_ignored(
    spark, archive, folder
):
    propagate_changes(archive, folder)
    silver = open_versioned_silver(spark, f"{folder}/silver")
    before = silver.snapshot()
    revisions_df = make_df(spark, REVISIONS_SCHEMA, REVISION_LOG)
    for table_name in ("applied_revisions", "silver"):
        with stopped_before_commit_to(table_name):
            apply_revisions_to_lake(revisions_df, folder)

    release = apply_revisions_to_lake(revisions_df, folder)

    yearly_flights = collect_tuples(
        release.read("yearly_trends"), "year", "total_flights"
    )
    assert yearly_flights == [(2019, 100), (2020, 100), (2024, 100)]
    assert silver.snapshot().changed_since(before) == {"2020", "2021", "2024"}
    assert (
        apply_revisions_to_lake(
            make_df(spark, REVISIONS_SCHEMA, REVISION_LOG[1:3]), folder
        ).number
        == release.number
    )
