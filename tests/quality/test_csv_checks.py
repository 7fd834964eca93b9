from onblock.plans.bronze import read_bronze
from onblock.quality.csv_checks import StrictLoadCounts, load_csv_strict
from onblock.schema import CSV_LINES_SCHEMA
from tests.helpers import assert_same_rows
from tests.samples import (
    HEADER,
    bronze,
    make_csv_line,
    make_df,
    make_archived_lines,
    make_record,
)


def test_strict_load_writes_well_formed_lines_as_typed_records(spark, folder):
    # Synthetic lines; the last two are intentionally malformed.
    csv_lines = [
        HEADER,
        make_csv_line(),
        "",
        make_csv_line(carrier='""'),
        make_csv_line(year="abc"),
        "2020,1",
    ]
    lines_df = make_df(
        spark, CSV_LINES_SCHEMA, make_archived_lines({"export.csv": csv_lines})
    )

    counts = load_csv_strict(lines_df, f"{folder}/bronze", f"{folder}/held")

    assert counts == StrictLoadCounts(loaded=2, malformed=2)
    loaded_df = read_bronze(spark, f"{folder}/bronze").drop("ingested_at")
    assert_same_rows(
        loaded_df,
        bronze(spark, make_record(), make_record(carrier=None)).drop("ingested_at"),
    )
