from dataclasses import replace
from unittest.mock import MagicMock

import pytest

from onblock import session
from onblock.plans import audit, medallion
from onblock.plans.gold import read_all_gold
from onblock.plans.medallion import Lake, RunOptions
from onblock.plans.silver import read_silver
from tests.helpers import assert_same_rows, list_data_files, failing
from tests.samples import HEADER, make_csv_line


@pytest.fixture
def lake(tmp_path):
    lines = [
        HEADER,
        make_csv_line(),
        make_csv_line(year=2021, carrier="BB"),
        make_csv_line(arr_flights=""),
    ]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    return Lake.under(str(tmp_path), raw=str(tmp_path / "export.csv"))


def list_layer_files(lake):
    return {
        layer: list_data_files(getattr(lake, layer))
        for layer in ("bronze", "silver", "gold")
    }


def read_gold_metrics(spark, lake):
    return audit.unpivot_gold_metrics(read_all_gold(spark, lake.gold))


def test_full_run_reports_every_stage_and_is_idempotent(spark, lake):
    options = RunOptions(verify=True, min_flights=200)
    medallion.run(lake, options=options)
    first_run_metrics = read_gold_metrics(spark, lake).toArrow()

    reports = medallion.run(lake, options=options)

    row_counts = [(report.stage, report.rows) for report in reports]
    assert row_counts == [("bronze", 3), ("silver", 2), ("gold", 2 + 1 + 1 + 2)]
    assert all(report.seconds > 0 for report in reports)
    assert_same_rows(read_gold_metrics(spark, lake), first_run_metrics)
    audit_timestamps_df = read_silver(spark, lake.silver).select(
        "ingested_at", "processed_at"
    )
    assert audit_timestamps_df.dropna().distinct().count() == 1


def test_unselected_layers_are_not_rewritten(spark, lake):
    medallion.run(lake, spark=spark)

    for selected in (["silver"], ["bronze", "gold"]):
        files_before = list_layer_files(lake)
        medallion.run(lake, spark=spark, **dict.fromkeys(selected, True))

        assert [
            layer
            for layer, files in list_layer_files(lake).items()
            if files != files_before[layer]
        ] == selected


def test_run_stops_at_failed_stage_and_resumes_without_raw_files(spark, lake, caplog):
    with pytest.raises(Exception, match="made-up failure"):
        medallion.run(
            lake, options=RunOptions(before_silver_write=failing), spark=spark
        )

    files_after_failure = list_layer_files(lake)
    assert "stage silver failed" in caplog.text
    assert files_after_failure["bronze"] and not files_after_failure["gold"]

    medallion.run(replace(lake, raw="nowhere"), silver=True, gold=True, spark=spark)

    assert list_layer_files(lake)["bronze"] == files_after_failure["bronze"]
    assert read_silver(spark, lake.silver).count() == 2
    assert [df.count() for df in read_all_gold(spark, lake.gold).values()] == [
        2,
        1,
        0,
        2,
    ]


def test_run_closes_its_own_session_on_failure(lake, monkeypatch):
    mock_session = MagicMock()
    mock_session.__enter__.return_value._jsc.hadoopConfiguration.side_effect = OSError(
        "made-up failure"
    )
    monkeypatch.setattr(session, "_running_session", lambda: None)
    monkeypatch.setattr(session, "open_session", lambda: mock_session)

    with pytest.raises(OSError, match="made-up failure"):
        medallion.run(lake)

    mock_session.__exit__.assert_called_once()
