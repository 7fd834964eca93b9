from onblock.plans.duckdb_sql import PARSED_LINES
from onblock.sources import tables
from onblock.sources.csv_exports import (
    archive_exports,
    export_name,
    read_exports,
    restore_exports,
)
from tests.helpers import assert_same_rows, settings, collect_tuples
from tests.samples import HEADER, make_csv_line


def test_multipart_restore_preserves_records_and_file_names(spark, awkward, folder):
    restore_exports(
        tables.delay_csv_lines(spark, awkward.folder), folder, lines_per_part=2
    )

    restored_df = read_exports(spark, folder).select(
        export_name().alias("file_name"), "*"
    )

    assert_same_rows(restored_df, awkward.sql(f"SELECT * FROM {PARSED_LINES}"))


def test_only_headers_are_skipped_regardless_of_input_partitioning(spark, tmp_path):
    months_by_file = {"long.csv": range(40), "a.csv": [40], "b.csv": [41], "c.csv": []}
    for name, months in months_by_file.items():
        (tmp_path / name).write_text(
            "\n".join([HEADER, *(make_csv_line(month=n) for n in months)])
        )
    small_splits_conf = {
        "spark.sql.files.maxPartitionBytes": "1500",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }

    with settings(spark, small_splits_conf):
        actual = collect_tuples(read_exports(spark, str(tmp_path)), "month")

    assert actual == [(month,) for month in range(42)]


def test_unselected_exports_are_not_opened(spark, tmp_path):
    (tmp_path / "wanted.csv").write_text(f"{HEADER}\n{make_csv_line()}")
    (tmp_path / "other.csv.gz").write_text(
        "corrupt on purpose, so that reading it fails"
    )

    assert read_exports(spark, str(tmp_path), only=["wanted.csv"]).count() == 1


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "a long+one.csv": [f"line {n}" if n % 9 else "" for n in range(500)],
        "b.csv": ["é"],
    }
    files["2024/b.csv"] = ["in a folder"]
    (tmp_path / "2024").mkdir()
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        archived_df = archive_exports(spark, str(tmp_path))

    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert collect_tuples(archived_df.drop("line_id")) == sorted(expected)
