import gzip

from onblock.plans.bronze import load_bronze, read_bronze
from tests.helpers import assert_same_rows, logged_tasks, collect_tuples
from tests.samples import HEADER, bronze, make_csv_line, make_record


def test_loads_gzipped_csv_and_csv_with_bom_and_crlf(spark, tmp_path, folder):
    csv_text = f"{HEADER}\n{make_csv_line()}\n"
    landing_dir = tmp_path / "raw"
    landing_dir.mkdir()
    (landing_dir / "packed.csv.gz").write_bytes(gzip.compress(csv_text.encode()))
    (landing_dir / "sheet.csv").write_text(
        csv_text, encoding="utf-8-sig", newline="\r\n"
    )

    load_bronze(spark, str(landing_dir), folder, verify=True)

    expected_df = bronze(spark, make_record(), make_record())
    assert_same_rows(
        read_bronze(spark, folder).drop("ingested_at"), expected_df.drop("ingested_at")
    )


def test_loads_very_wide_line_in_single_pass(spark, tmp_path, folder):
    # The second line is intentionally malformed.
    csv_path = tmp_path / "export.csv"
    csv_path.write_text(
        "\n".join([HEADER, make_csv_line() + "," * 300_000, make_csv_line(month=2)])
    )

    with logged_tasks(spark, tmp_path / "log") as tasks:
        assert load_bronze(spark, str(csv_path), folder) == 2

    assert [task.scanned for task in tasks] == [3]
    assert collect_tuples(read_bronze(spark, folder), "month", "arr_flights") == [
        (1, 100),
        (2, 100),
    ]


def test_parses_only_plain_numbers_and_keeps_tab_only_lines(spark, tmp_path, folder):
    # All lines except the header are intentionally malformed.
    lines = [
        make_csv_line(arr_flights=text, carrier='"A""B"')
        for text in ("12d", "5F", "0x1p3")
    ]
    csv_path = tmp_path / "export.csv"
    csv_path.write_text("\n".join(["  ", "\t", HEADER, *lines, "\t", ""]))

    load_bronze(spark, str(csv_path), folder)

    actual = collect_tuples(read_bronze(spark, folder), "carrier", "arr_flights")
    assert actual == [(None, None), *[('A"B', None)] * 3, ("carrier", None)]
