from onblock.maintenance.duplicates import write_latest_records
from tests.helpers import collect_tuples
from tests.samples import NAN, bronze, make_record, utc


def test_keeps_latest_record_even_without_flights_and_quarantines_null_keys(
    spark, folder
):
    redelivered_record = make_record(arr_flights=NAN, ingested_at=utc(2021))
    bronze_df = bronze(
        spark,
        make_record(),
        make_record(),
        redelivered_record,
        make_record(airport=None),
    )

    assert write_latest_records(bronze_df, f"{folder}/latest", f"{folder}/keyless") == 1

    latest_df = spark.read.parquet(f"{folder}/latest")
    assert collect_tuples(latest_df, "arr_flights", "version_count") == [(0, 3)]
    assert collect_tuples(spark.read.parquet(f"{folder}/keyless"), "airport") == [
        (None,)
    ]
