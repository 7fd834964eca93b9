from onblock.plans.silver import read_silver
from onblock.quality.quarantine import (
    QuarantineCounts,
    apply_load_quality_gate,
    quarantine_invalid_records,
)
from tests.helpers import collect_tuples
from tests.samples import NAN, bronze, make_record, utc


def test_quarantine_splits_valid_and_invalid_records_and_is_idempotent(spark, folder):
    no_service = make_record(arr_flights=None, arr_del15=NAN)
    borderline_valid = make_record(arr_cancelled=80.0, arr_delay=1200.5)
    violates_all_rules = make_record(
        carrier=None, month=13, nas_ct=-1.0, arr_diverted=81.0, arr_delay=1201.0
    )
    bronze_df = bronze(
        spark, no_service, borderline_valid, violates_all_rules, make_record(month=None)
    )

    for _ in range(2):
        counts = quarantine_invalid_records(
            bronze_df, f"{folder}/silver", f"{folder}/held"
        )

    assert counts == QuarantineCounts(valid=2, quarantined=2, published=1)
    assert collect_tuples(read_silver(spark, f"{folder}/silver"), "arr_delay") == [
        (1200.5,)
    ]
    assert collect_tuples(spark.read.parquet(f"{folder}/held"), "reasons") == [
        ("missing_key",),
        ("missing_key,bad_month,negative_measure,too_many_outcomes,minutes_mismatch",),
    ]


def test_quality_gate_quarantines_entire_load_only_above_ten_percent_invalid(
    spark, folder
):
    def make_load(year, valid_count):
        return [
            make_record(ingested_at=utc(year), month=month)
            for month in [0, *[1] * valid_count]
        ]

    bronze_df = bronze(
        spark, *make_load(2020, valid_count=9), *make_load(2021, valid_count=8)
    )

    results_df = apply_load_quality_gate(
        bronze_df, f"{folder}/silver", f"{folder}/held", f"{folder}/verdicts"
    )

    assert collect_tuples(results_df) == [
        (utc(2020), 10, 1, True),
        (utc(2021), 9, 1, False),
    ]
    assert (
        collect_tuples(read_silver(spark, f"{folder}/silver"), "ingested_at")
        == [(utc(2020),)] * 9
    )
    reason_counts = dict(
        collect_tuples(spark.read.parquet(f"{folder}/held").groupBy("reasons").count())
    )
    assert reason_counts == {
        "bad_month": 1,
        "rejected_load": 8,
        "rejected_load,bad_month": 1,
    }
