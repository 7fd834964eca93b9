import pytest

from onblock.quality.csv_layouts import LINES_PER_BLOCK, parse_records_by_header
from onblock.schema import CSV_LINES_SCHEMA
from tests.helpers import assert_same_rows, collect_tuples
from tests.samples import (
    HEADER,
    bronze,
    make_csv_line,
    make_df,
    make_archived_lines,
    make_record,
)


def test_parsing_by_header_handles_schema_drift(spark):
    swapped_header = HEADER.replace("year,month", "MONTH, Year")
    files = {
        "usual.csv": [HEADER, make_csv_line()],
        "swapped.csv": [swapped_header, make_csv_line(year=1, month=2020)],
        "extra.csv": [f"note,{HEADER}", f'"a, b",{make_csv_line()}'],
        "renamed.csv": [HEADER.replace("arr_del15", "late"), make_csv_line()],
        "bare.csv": [make_csv_line()],
        "wide.csv": [HEADER, make_csv_line() + "," * 300_000],
        "no_year.csv": [
            HEADER.removeprefix("year,"),
            make_csv_line().removeprefix("2020,"),
        ],
    }

    parsed_df = parse_records_by_header(
        make_df(spark, CSV_LINES_SCHEMA, make_archived_lines(files))
    )

    expected_df = bronze(spark, *[make_record()] * 6, make_record(year=None))
    assert_same_rows(parsed_df, expected_df.drop("ingested_at"))


def test_column_rename_is_inferred_only_when_position_is_unambiguous(spark):
    renamed_header = HEADER.replace("arr_del15", "late")
    files = {
        "extra and renamed.csv": [f"id,{renamed_header}", f"77,{make_csv_line()}"],
        "both ends.csv": [HEADER.replace("year", "yr") + "_mins", make_csv_line()],
        "two for one.csv": [HEADER.replace("year", "id,yr"), f"77,{make_csv_line()}"],
        "one for two.csv": [
            renamed_header.replace("carrier_ct,", ""),
            make_csv_line().replace("20.0,", "", 1),
        ],
        "named twice.csv": [f"{HEADER},month", f"{make_csv_line()},9"],
    }

    parsed_df = parse_records_by_header(
        make_df(spark, CSV_LINES_SCHEMA, make_archived_lines(files))
    )

    expected_nulls = [
        {},
        {},
        {"year": None},
        {"arr_del15": None, "carrier_ct": None},
        {"month": None},
    ]
    assert_same_rows(
        parsed_df,
        bronze(spark, *(make_record(**nulls) for nulls in expected_nulls)).drop(
            "ingested_at"
        ),
    )


@pytest.mark.parametrize("lines_per_block", [2, LINES_PER_BLOCK])
def test_each_header_starts_new_layout_and_is_excluded_from_records(
    spark, lines_per_block
):
    swapped_header = HEADER.replace("arr_flights,arr_del15", "arr_del15,arr_flights")
    swapped_lines = [
        make_csv_line(month=n, arr_flights=7, arr_del15=100) for n in range(2, 7)
    ]
    csv_lines = [
        make_csv_line(),
        swapped_header,
        *swapped_lines,
        HEADER.upper(),
        HEADER,
        make_csv_line(month=7),
    ]
    lines_df = make_df(
        spark, CSV_LINES_SCHEMA, make_archived_lines({"export.csv": csv_lines})
    )

    parsed_df = parse_records_by_header(lines_df, lines_per_block)

    expected = [(1, 100, 20), *((month, 100, 7) for month in range(2, 7)), (7, 100, 20)]
    assert collect_tuples(parsed_df, "month", "arr_flights", "arr_del15") == expected
