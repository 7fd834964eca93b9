from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from onblock.operators.joins import BROADCAST_LIMIT_CONF
from onblock.operators.merges import upsert
from onblock.schema import BIGINT, INT, build_schema
from onblock.sources.versioned import VersionedTable
from tests.helpers import logged_tasks, settings, collect_tuples
from tests.samples import table

COLUMNS = "year int, id bigint, amount int"
KEY = ["year", "id"]
TWO_KEY_LIMIT_SETTINGS = {BROADCAST_LIMIT_CONF: "64"}
CHANGES = [(year, row_id, 1) for year in (2020, 2021, 2022) for row_id in (0, 1)]


def zeros(spark, year, row_count, files=1):
    ids_df = spark.range(row_count, numPartitions=files)
    return ids_df.select(F.lit(year).alias("year"), "id", F.lit(0).alias("amount"))


@pytest.fixture
def stored(spark, folder):
    target_table = VersionedTable(
        spark, folder, build_schema(year=INT, id=BIGINT, amount=INT), "year"
    )
    for year in (2020, 2021, 2022):
        target_table.append(zeros(spark, year, 100))
    return target_table


def test_existing_rows_are_not_shuffled_when_keys_per_partition_fit_broadcast_limit(
    spark, stored, tmp_path
):
    before = stored.snapshot()

    with settings(spark, TWO_KEY_LIMIT_SETTINGS), logged_tasks(
        spark, tmp_path / "events"
    ) as tasks:
        upsert(stored, table(spark, COLUMNS, CHANGES), KEY)

    assert sum(task.shuffled for task in tasks) <= 2 * len(CHANGES)
    assert collect_tuples(stored.read().filter("id < 2")) == CHANGES
    assert (stored.read().count(), stored.snapshot().version) == (
        300,
        before.version + 1,
    )


def test_upsert_failure_between_batches_leaves_table_unchanged(spark, stored):
    before = stored.snapshot()
    fail_second_batch = patch.object(VersionedTable, "stage", side_effect=[[], OSError])

    with settings(spark, TWO_KEY_LIMIT_SETTINGS), fail_second_batch, pytest.raises(
        OSError
    ):
        upsert(stored, table(spark, COLUMNS, CHANGES), KEY)

    assert stored.snapshot() == before


def test_upsert_merges_partition_with_too_many_keys_to_broadcast(spark, folder):
    schema = "day date, id int, amount int"
    busy_day = date(2024, 1, 1)
    quiet_day = date(2024, 1, 2)
    existing_df = table(
        spark,
        schema,
        [(busy_day, 1, 5), (busy_day, 2, 5), (quiet_day, 1, 5), (quiet_day, 2, 5)],
    )
    changes_df = table(
        spark,
        schema,
        [(busy_day, 1, 6), (busy_day, 2, 0), (busy_day, 3, 6), (quiet_day, 1, 0)],
    )
    target_table = VersionedTable(spark, folder, existing_df.schema, "day")
    target_table.append(existing_df)

    with settings(spark, TWO_KEY_LIMIT_SETTINGS):
        upsert(target_table, changes_df, ["day", "id"], keep=F.col("amount") > 0)

    assert collect_tuples(target_table.read()) == [
        (busy_day, 1, 6),
        (busy_day, 3, 6),
        (quiet_day, 2, 5),
    ]


def test_mixed_file_sizes_do_not_skew_write_tasks(spark, stored, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    stored.append(zeros(spark, 2023, 2000 * cores, files=cores))
    stored.append(zeros(spark, 2023, 3 * cores, files=3 * cores))

    with logged_tasks(spark, tmp_path / "events") as tasks:
        upsert(stored, table(spark, COLUMNS, [(2023, -1, 1)]), KEY)

    assert sum(task.written for task in tasks) == 2003 * cores + 1
    assert max(task.written for task in tasks) <= 2 * 2000
