import pytest

from onblock.maintenance.gated_loads import (
    QualityGateTables,
    backfill_with_quality_gate,
    build_load_report,
    load_with_quality_gate,
)
from onblock.maintenance.silver_loads import backfill, load_new_rows
from onblock.quality.expectations import suggest_checks
from tests.helpers import stopped_before_commit_to, collect_tuples
from tests.samples import bronze, make_record, utc

LOAD_OUTCOME_COLUMNS = (
    "judged_in_run",
    "accepted",
    "published_rows",
    "quarantined_rows",
)


def load(year, sound, faulty=0):
    return [
        make_record(ingested_at=utc(year), month=month)
        for month in [1] * sound + [13] * faulty
    ]


@pytest.fixture
def gate(spark, folder):
    return QualityGateTables.under(spark, folder)


def test_failure_at_any_commit_causes_no_data_loss_or_duplicates(spark, gate):
    records = [*load(2020, sound=9, faulty=1)]
    for year, table_name in enumerate(["verdicts", "quarantine", "silver"], start=2021):
        with stopped_before_commit_to(table_name):
            load_with_quality_gate(gate, bronze(spark, *records))
        records += load(year, sound=1, faulty=year % 2)

    load_with_quality_gate(gate, bronze(spark, *records))

    outcomes = [
        row[1:]
        for row in collect_tuples(
            build_load_report(gate), "ingested_at", *LOAD_OUTCOME_COLUMNS
        )
    ]
    assert outcomes == [
        (1, True, 9, 1),
        (1, False, 0, 2),
        (2, True, 1, 0),
        (3, False, 0, 2),
    ]


def test_rejects_load_that_fails_suggested_checks(spark, gate):
    checks = suggest_checks(bronze(spark, *load(2018, sound=10), *load(2019, sound=10)))

    load_with_quality_gate(
        gate, bronze(spark, *load(2020, sound=10), *load(2021, sound=3)), 1, checks
    )

    assert collect_tuples(build_load_report(gate), *LOAD_OUTCOME_COLUMNS) == [
        (1, False, 0, 3),
        (1, True, 10, 0),
    ]


def test_later_jobs_exclude_rejected_loads_and_preserve_ungated_loads(spark, gate):
    load_new_rows(gate.silver, bronze(spark, *load(2019, sound=1)))
    bronze_df = bronze(spark, *load(2019, sound=1), *load(2020, sound=1, faulty=1))
    load_with_quality_gate(gate, bronze_df)

    with pytest.raises(ValueError, match="gated"):
        load_new_rows(gate.silver, bronze_df)
    with pytest.raises(ValueError, match="gated"):
        backfill(gate.silver, bronze_df, [2020])
    backfill_with_quality_gate(gate, bronze_df, [2020])

    assert collect_tuples(gate.silver.read(), "ingested_at") == [(utc(2019),)]
