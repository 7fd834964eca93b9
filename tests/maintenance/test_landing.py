import pytest

from onblock.maintenance.landing import open_landed_bronze, landing_to_gold
from onblock.plans.silver import open_versioned_silver
from tests.helpers import stopped_before_commit_to, collect_tuples
from tests.samples import HEADER, make_csv_line


@pytest.fixture
def run(spark, tmp_path, folder):
    """Return a function that writes CSV exports with one record per given year and runs the job.

    The function returns the number of files loaded and the total flights by year.
    """
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_exports_and_run(**exports):
        for name, years in exports.items():
            lines = (
                [HEADER, *(make_csv_line(year=year) for year in years)] if years else []
            )
            (landing_dir / f"{name} [1]+%.csv").write_text("\n".join(lines))
        report = landing_to_gold(spark, str(landing_dir), folder)
        yearly_flights = collect_tuples(
            report.release.read("yearly_trends"), "year", "total_flights"
        )
        return report.files_loaded, dict(yearly_flights)

    return write_exports_and_run


def test_redelivered_export_replaces_its_rows_without_rewriting_other_partitions(
    spark, run, folder
):
    silver = open_versioned_silver(spark, f"{folder}/silver")
    assert run(a=[2018, 2019], b=[2019, 2020], c=[2021])[0] == 3
    before = silver.snapshot()

    assert run(b=[2019], c=[], d=[2022]) == (3, {2018: 100, 2019: 200, 2022: 100})

    assert silver.snapshot().partitions == {"2018", "2019", "2022"}
    assert "2018" not in silver.snapshot().changed_since(before)
    assert (
        open_landed_bronze(spark, folder)
        .read()
        .select("ingested_at")
        .distinct()
        .count()
        == 2
    )


def test_recovers_from_failure_at_any_layer_and_next_run_is_noop(run, tmp_path):
    for copies, table_name in enumerate(["totals", "silver", "bronze"], start=1):
        with stopped_before_commit_to(table_name):
            run(a=[2020] * copies)

    assert run() == (1, {2020: 300})
    paths_before = set(tmp_path.rglob("*"))
    assert run() == (0, {2020: 300})
    assert set(tmp_path.rglob("*")) == paths_before
