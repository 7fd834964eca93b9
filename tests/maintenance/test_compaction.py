from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from onblock.maintenance.compaction import CompactionResult, compact
from onblock.schema import BIGINT, INT, build_schema
from onblock.sources.versioned import VersionedTable
from tests.helpers import logged_tasks, collect_tuples


def rows(spark, year, row_count, files=1):
    ids_df = spark.range(row_count, numPartitions=files)
    return ids_df.select(F.lit(year).alias("year"), F.xxhash64("id").alias("noise"))


@pytest.fixture
def stored(spark, folder):
    table = VersionedTable(spark, folder, build_schema(year=INT, noise=BIGINT), "year")
    for year, file_count in ((2020, 3), (2020, 1), (2021, 1)):
        table.append(rows(spark, year, 6, file_count))
    return table


def test_rewrites_only_partitions_with_multiple_small_files(stored):
    before = stored.snapshot()

    assert compact(stored) == [
        CompactionResult("2020", 4, 1),
        CompactionResult("2021", 1, 1),
    ]

    assert stored.snapshot().changed_since(before) == {"2020"}
    assert collect_tuples(stored.read()) == collect_tuples(stored.read(before))


def test_does_not_rewrite_large_files(spark, stored):
    large_file_folder = stored.append(rows(spark, 2020, 10_000)).folders[-1]

    assert compact(stored, target_bytes=100_000)[0] == CompactionResult("2020", 5, 2)
    assert large_file_folder in stored.snapshot().folders


def test_skips_partitions_below_min_writes(stored):
    assert compact(stored, min_writes=3) == []


def test_failure_before_commit_leaves_table_unchanged(stored):
    rows_before = collect_tuples(stored.read())

    with patch.object(VersionedTable, "commit", side_effect=OSError), pytest.raises(
        OSError
    ):
        compact(stored)

    assert collect_tuples(stored.read()) == rows_before
    assert compact(stored)[0].files_after == 1
    assert collect_tuples(stored.read()) == rows_before


def test_append_and_compaction_tasks_do_not_buffer_rows_in_memory(
    spark, stored, tmp_path
):
    multi_year_df = rows(spark, 2020, 1000, files=2).withColumn(
        "year", 2020 + F.pmod("noise", 3)
    )

    with logged_tasks(spark, tmp_path / "events") as tasks:
        stored.append(multi_year_df)
        report = compact(stored)

    assert report == [
        CompactionResult("2020", 6, 1),
        CompactionResult("2021", 3, 1),
        CompactionResult("2022", 2, 1),
    ]
    assert {task.memory for task in tasks if task.written} == {0}
    assert stored.read().count() == 1018
