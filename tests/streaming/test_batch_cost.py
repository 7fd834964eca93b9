"""Tests for micro-batch I/O and shuffle cost, measured from the Spark event log."""

from collections import defaultdict
from functools import partial
from statistics import median

import pytest

from onblock.operators.joins import DEFAULT_BROADCAST_LIMIT_BYTES, BROADCAST_LIMIT_CONF
from onblock.schema import ARRIVALS_SCHEMA, REVISIONS_SCHEMA
from onblock.sources import tables
from onblock.streaming import corrections, intake, monitors, monthly, sinks, turnarounds
from tests.helpers import logged_tasks, settings, collect_tuples
from tests.samples import make_flight, make_revision

STORED, BATCH = 5000, 20


def numbered_flight(number):
    return make_flight(number, lag=number / STORED, airport=f"A{number % STORED}")


def numbered_revision(number):
    return make_revision(number, airport=f"A{number % STORED}")


@pytest.mark.parametrize("name", ["revisions", "intake", "monthly", "hours"])
def test_batch_cost_scales_with_batch_size_not_table_size(
    spark, feed_for, awkward, tmp_path, name
):
    monthly_job = partial(
        monthly.maintain_monthly_records,
        carriers=tables.carriers(spark, awkward.folder),
        airports=tables.airports(spark, awkward.folder),
    )
    job, schema, make_row = {
        "revisions": (corrections.apply_revisions, REVISIONS_SCHEMA, numbered_revision),
        "intake": (intake.take_in, ARRIVALS_SCHEMA, numbered_flight),
        "monthly": (monthly_job, ARRIVALS_SCHEMA, numbered_flight),
        "hours": (monitors.monitor_airport_hours, ARRIVALS_SCHEMA, numbered_flight),
    }[name]
    harness = feed_for(job, schema)
    harness.deliver(*map(make_row, range(STORED)))

    with logged_tasks(spark, tmp_path / "log") as tasks:
        harness.deliver(*map(make_row, range(STORED, STORED + BATCH)))

    assert BATCH <= sum(task.written for task in tasks) <= 2 * BATCH
    assert sum(task.shuffled for task in tasks) <= 10 * BATCH
    if name in ("revisions", "intake"):
        assert sum(task.scanned for task in tasks) <= 10 * BATCH


def test_compaction_drops_superseded_aggregates(spark, feed_for, monkeypatch):
    monkeypatch.setattr(sinks, "WRITES_PER_COMPACTION", 2)
    harness = feed_for(monitors.monitor_airport_hours)

    harness.deliver(make_flight(1))
    harness.deliver(make_flight(2))

    hourly_df = monitors.read_airport_hours(spark, harness.target)
    assert collect_tuples(spark.read.parquet(*hourly_df.inputFiles()), "flights") == [
        (2,)
    ]


@pytest.mark.parametrize("broadcast_limit", [DEFAULT_BROADCAST_LIMIT_BYTES, 0])
def test_hot_inbound_flight_id_does_not_cause_shuffle_skew(
    spark, feed_for, tmp_path, broadcast_limit
):
    flights = [
        make_flight(n, due=n / 999, inbound_flight_id=n - 1 if n % 3 else 0)
        for n in range(6000)
    ]
    shuffle_conf = {
        BROADCAST_LIMIT_CONF: str(broadcast_limit),
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.enabled": "false",
    }
    harness = feed_for(turnarounds.store_delay_pairs)

    with settings(spark, shuffle_conf), logged_tasks(spark, tmp_path / "log") as tasks:
        harness.deliver(*flights)

    shuffle_reads_by_stage = defaultdict(list)
    for task in tasks:
        shuffle_reads_by_stage[task.stage].append(task.received)
    large_shuffles = [
        counts for counts in shuffle_reads_by_stage.values() if sum(counts) > 1000
    ]
    assert large_shuffles and all(
        len(counts) >= 64 and max(counts) <= 4 * median(counts)
        for counts in large_shuffles
    )
    assert turnarounds.read_delay_pairs(spark, harness.target).count() == 5999
