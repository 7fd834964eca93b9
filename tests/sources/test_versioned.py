import pytest

from onblock.schema import INT, build_schema
from onblock.sources.commits import CommitConflict
from onblock.sources.versioned import StagedChange, VersionedTable
from tests.helpers import failing, collect_tuples
from tests.samples import table


@pytest.fixture
def rows(spark):
    return lambda *records: table(spark, "year int, amount int", records)


@pytest.fixture
def stored(spark, folder, rows):
    versioned_table = VersionedTable(
        spark, folder, build_schema(year=INT, amount=INT), "year"
    )
    versioned_table.append(rows((None, 0), (2020, 1), (2021, 2)))
    return versioned_table


def stage_2020_overwrite(target_table, rows):
    return StagedChange(
        target_table.snapshot(),
        target_table.stage(rows((2020, 9))),
        replaced=frozenset(["2020"]),
    )


def test_reads_are_snapshot_isolated(stored, rows):
    change = stage_2020_overwrite(stored, rows)
    pre_commit_df = stored.read()

    stored.commit(change)

    assert collect_tuples(pre_commit_df) == [(None, 0), (2020, 1), (2021, 2)]
    assert collect_tuples(stored.read()) == [(None, 0), (2020, 9), (2021, 2)]


def test_failed_append_commits_no_rows(stored, rows):
    with pytest.raises(Exception, match="made-up failure"):
        stored.append(failing(rows((2020, 5), (2021, 6)), "amount = 6"))

    assert stored.read().count() == 3


def test_writes_to_different_partitions_do_not_conflict(stored, rows):
    change = stage_2020_overwrite(stored, rows)
    stored.append(rows((2021, 3)))

    stored.commit(change)

    assert collect_tuples(stored.read()) == [(None, 0), (2020, 9), (2021, 2), (2021, 3)]


def test_overwrite_conflicts_with_concurrent_append_to_same_partition(stored, rows):
    change = stage_2020_overwrite(stored, rows)
    stored.append(rows((2020, 3)))

    with pytest.raises(CommitConflict):
        stored.commit(change)


def test_compaction_conflicts_with_concurrent_overwrite(stored, rows):
    snapshot = stored.snapshot()
    source_folders = frozenset(snapshot.folders_in(["2020"]))
    compaction = StagedChange(
        snapshot,
        stored.stage(stored.read_folders(source_folders)),
        dropped=source_folders,
    )
    stored.commit(stage_2020_overwrite(stored, rows))

    with pytest.raises(CommitConflict):
        stored.commit(compaction)


def test_only_replaced_folders_expire(stored, rows):
    [replaced_folder] = stored.snapshot().folders_in(["2020"])
    stored.commit(stage_2020_overwrite(stored, rows))

    assert stored.expired_folders(oldest_version_kept=1) == []
    assert stored.expired_folders(oldest_version_kept=2) == [
        f"{stored.root}/data/{replaced_folder}"
    ]
