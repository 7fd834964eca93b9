import pytest

from onblock.plans.audit import reconcile_layers
from onblock.plans.gold import yearly_trends
from onblock.plans.silver import (
    build_silver,
    read_silver,
    rebalance_by_year,
    open_versioned_silver,
    write_silver,
)
from tests.helpers import list_data_files, failing, collect_tuples
from tests.samples import bronze, make_record, silver


@pytest.fixture
def stored(spark, folder):
    write_silver(
        silver(
            spark,
            make_record(year=None),
            make_record(year=2020),
            make_record(year=2021),
        ),
        folder,
    )
    return folder


def flights_by_year(spark, folder):
    return collect_tuples(read_silver(spark, folder), "year", "arr_flights")


def test_rerun_overwrites_only_partitions_with_new_rows(spark, stored):
    original_2020_files = list_data_files(f"{stored}/year=2020")
    bronze_df = bronze(
        spark, make_record(year=2021, arr_flights=7.0), make_record(arr_flights=0.0)
    )

    counts = build_silver(bronze_df, stored, verify=True)

    assert (counts.rows_read, counts.rows_removed, counts.rows_written) == (2, 1, 1)
    assert flights_by_year(spark, stored) == [(None, 100), (2020, 100), (2021, 7)]
    assert list_data_files(f"{stored}/year=2020") == original_2020_files


def test_full_refresh_removes_stale_partitions(spark, stored):
    write_silver(silver(spark, make_record(year=2022)), stored, full_refresh=True)

    assert flights_by_year(spark, stored) == [(2022, 100)]


def test_failed_rerun_preserves_existing_partitions(spark, stored):
    silver_df = silver(spark, make_record(arr_flights=7.0), make_record(year=2021))

    with pytest.raises(Exception, match="made-up failure"):
        write_silver(failing(silver_df, "year = 2021"), stored)

    assert flights_by_year(spark, stored) == [(None, 100), (2020, 100), (2021, 100)]


@pytest.mark.parametrize(("flights", "files"), [(100.0, 2), (0.0, 0)])
def test_rebalance_writes_one_file_per_small_partition(spark, folder, flights, files):
    bronze_df = bronze(
        spark, *(make_record(year=2020 + n % 2, arr_flights=flights) for n in range(16))
    )

    counts = build_silver(bronze_df, folder, before_write=rebalance_by_year)

    assert (counts.rows_read, len(list_data_files(folder))) == (16, files)


def test_full_refresh_rejects_versioned_table(spark, folder):
    open_versioned_silver(spark, folder).append(silver(spark, make_record()))

    with pytest.raises(ValueError, match="versioned"):
        write_silver(silver(spark), folder, full_refresh=True)

    assert flights_by_year(spark, folder) == [(2020, 100)]


def test_reconciliation_reports_first_stale_layer(spark, stored):
    bronze_df = bronze(
        spark, make_record(year=None), make_record(year=2020), make_record(year=2022)
    )
    trends_df = yearly_trends(
        silver(spark, make_record(year=None), make_record(arr_delay=1201.0))
    )

    reconciliation_df = reconcile_layers(
        bronze_df, read_silver(spark, stored), trends_df
    )

    assert dict(collect_tuples(reconciliation_df, "year", "status")) == {
        None: "ok",
        2020: "gold_differs",
        2021: "silver_differs",
        2022: "silver_differs",
    }
