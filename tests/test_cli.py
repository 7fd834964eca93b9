import pytest

from onblock.catalog import STREAM_JOBS, discover_queries
from onblock.cli import main
from onblock.plans.silver import read_silver
from tests.helpers import collect_tuples
from tests.samples import HEADER, make_csv_line

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def lake(tmp_path):
    (tmp_path / "raw").mkdir()
    write_raw_file(
        tmp_path, "first.csv", HEADER, make_csv_line(), make_csv_line(year=2021)
    )
    return tmp_path


def write_raw_file(lake, filename, *lines):
    (lake / "raw" / filename).write_text("\n".join(lines))


def onblock(*args):
    main([str(arg) for arg in args])


def assert_fails_before_writing(lake, error_pattern, command, *args):
    """Assert that the command raises a matching ValueError without adding or removing paths."""
    paths_before = set(lake.rglob("*"))
    with pytest.raises(ValueError, match=error_pattern):
        onblock(command, lake, *args)
    assert set(lake.rglob("*")) == paths_before


def test_run_preview_audit_and_sql_end_to_end(spark, lake, capsys):
    onblock("run", lake, "--preview", "--min-flights", 1)
    assert "Norby, NB: Field" in capsys.readouterr().out
    onblock("audit", lake)

    onblock(
        "sql",
        lake,
        "SELECT count(*) AS n FROM silver_flights",
        "--output",
        lake / "answer",
    )
    assert collect_tuples(spark.read.parquet(str(lake / "answer"))) == [(2,)]

    write_raw_file(lake, "second.csv", HEADER, make_csv_line(year=2022))
    onblock("run", lake, "--bronze")
    with pytest.raises(SystemExit, match="1 not ok"):
        onblock("audit", lake)


def test_streaming_ingestion_with_incremental_loads_end_to_end(lake, capsys):
    onblock("stream", "bronze", lake / "raw", lake / "bronze")
    onblock("load", lake)
    write_raw_file(lake, "second.csv", HEADER, make_csv_line(month=2))
    onblock("stream", "bronze", lake / "raw", lake / "bronze")
    onblock("load", lake)
    onblock("backfill", lake, 2021)
    onblock("compact", lake)
    onblock("publish", lake)
    onblock("run", lake, "--gold")
    onblock("audit", lake)

    stdout = capsys.readouterr().out
    assert "2020: 2 files, now 1" in stdout
    assert "Release 1" in stdout


def test_streams_can_be_chained_but_cannot_share_sinks_with_batch_jobs(spark, lake):
    onblock("stream", "bronze", lake / "raw", lake / "bronze")
    onblock("stream", "silver", lake / "bronze", lake / "silver")
    assert read_silver(spark, str(lake / "silver")).count() == 2

    assert_fails_before_writing(lake, "maintained by a stream", "run")
    assert_fails_before_writing(lake, "would be hidden", "load")

    onblock("run", lake / "other", "--raw", lake / "raw", "--bronze")
    with pytest.raises(ValueError, match="already holds files"):
        onblock("stream", "bronze", lake / "raw", lake / "other" / "bronze")


def test_incremental_jobs_reject_fully_rebuilt_silver(spark, lake):
    onblock("run", lake, "--bronze")
    assert_fails_before_writing(lake, "nothing has been loaded", "backfill", 2019)
    onblock("run", lake, "--silver")

    for command in (["backfill", 2019], ["load"], ["load", "--gate"], ["sync"]):
        assert_fails_before_writing(lake, "would be hidden", *command)
    assert read_silver(spark, str(lake / "silver")).count() == 2


@pytest.mark.parametrize("is_streamed", [True, False])
def test_full_rebuild_is_rejected_after_incremental_silver_load(
    spark, lake, is_streamed
):
    stream_args = ["stream", "bronze", lake / "raw", lake / "bronze"]
    onblock(*stream_args if is_streamed else ["run", lake, "--bronze"])
    onblock("load", lake)

    for command in (["run"], ["run", "--bronze"], ["gate"]):
        assert_fails_before_writing(
            lake, "by a stream|versioned table|grows with Bronze", *command
        )
    onblock("load", lake)

    assert read_silver(spark, str(lake / "silver")).count() == 2


def test_quality_gate_persists_across_loads_and_backfills(spark, lake):
    onblock("stream", "bronze", lake / "raw", lake / "bronze")
    onblock("learn", lake)
    onblock("load", lake, "--bounds", lake / "bounds")
    write_raw_file(
        lake, "faulty.csv", HEADER, make_csv_line(month=13), make_csv_line(month=2)
    )
    onblock("stream", "bronze", lake / "raw", lake / "bronze")

    onblock("load", lake)
    onblock("backfill", lake, 2020)

    assert collect_tuples(read_silver(spark, str(lake / "silver")), "month") == [
        (1,),
        (1,),
    ]


def test_synced_lake_rejects_other_writers(lake, capsys):
    onblock("sync", lake)

    assert "1 exports loaded" in capsys.readouterr().out
    assert_fails_before_writing(lake, "another kind of job", "load")
    assert_fails_before_writing(lake, "versioned table", "run")


def test_revise_populates_silver_from_archive(spark, tmp_path, awkward):
    archive = f"{awkward.folder}/monthly_delays.parquet"

    onblock(
        "revise",
        tmp_path,
        f"{awkward.folder}/delay_revisions.parquet",
        "--archive",
        archive,
    )

    assert read_silver(spark, str(tmp_path / "silver")).count() > 100


def test_quality_gate_quarantines_invalid_batch(spark, lake):
    write_raw_file(lake, "faulty.csv", HEADER, make_csv_line(month=13))
    onblock("run", lake, "--bronze")

    onblock("gate", lake)

    assert spark.read.parquet(str(lake / "quarantine")).count() == 3
    assert_fails_before_writing(lake, "would be hidden", "load")


def test_header_check_fails_on_reordered_columns(lake, capsys):
    onblock("headers", lake / "raw")
    (lake / "raw" / "2024").mkdir()
    write_raw_file(lake, "2024/first.csv", HEADER.replace("year,month", "month,year"))

    with pytest.raises(SystemExit, match="1 not ok"):
        onblock("headers", lake / "raw")

    assert "reordered" in capsys.readouterr().out


def test_queries_are_listed_and_run_by_name(awkward, capsys):
    onblock("list")
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())

    onblock("query", "silver_row_accounting", awkward.folder)
    assert "rows_removed" in capsys.readouterr().out


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_stream_job_completes_on_empty_source(tmp_path, awkward, job):
    (tmp_path / "landing").mkdir()

    onblock(
        "stream",
        job,
        tmp_path / "landing",
        tmp_path / "target",
        "--tables",
        awkward.folder,
    )

    assert (tmp_path / "target" / "_checkpoint").is_dir()
