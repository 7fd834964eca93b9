"""Tests that streaming jobs handle edge-case input and micro-batch replay after a crash."""

from functools import partial

from onblock.plans.silver import read_silver
from onblock.schema import BRONZE_SCHEMA, REVISIONS_SCHEMA
from onblock.sources import tables
from onblock.streaming import (
    corrections,
    episodes,
    intake,
    layers,
    monitors,
    monthly,
    sinks,
    status_board,
    turnarounds,
)
from tests.helpers import stopped_before_commit_to, collect_tuples
from tests.samples import at, make_flight, make_record, make_revision


def test_silver_appends_each_record_exactly_once(spark, feed_for):
    harness = feed_for(layers.append_to_silver, BRONZE_SCHEMA)

    harness.deliver(make_record(), make_record())
    harness.crash()
    harness.deliver(make_record(year=None))

    assert collect_tuples(read_silver(spark, harness.target), "year") == [
        (None,),
        (2020,),
        (2020,),
    ]


def test_ranking_is_complete_after_every_batch(spark, feed_for):
    def collect_ranking():
        ranking_df = layers.read_airline_ranking(spark, harness.target)
        return collect_tuples(
            ranking_df, "performance_rank", "carrier", "total_flights"
        )

    harness = feed_for(layers.publish_airline_ranking, BRONZE_SCHEMA)
    harness.deliver(make_record())
    assert collect_ranking() == [(1, "AA", 100)]

    harness.crash()
    harness.deliver(make_record(carrier="BB", arr_delay=0.0))
    assert collect_ranking() == [(1, "BB", 100), (2, "AA", 100)]


def test_only_newer_upsert_replaces_or_restores_record(spark, feed_for):
    deletes = [
        make_revision(month, day=5, month=month, change_type="delete")
        for month in (1, 2)
    ]
    invalid = make_revision(9, airport=None)
    harness = feed_for(corrections.apply_revisions, REVISIONS_SCHEMA)

    harness.deliver(*deletes, make_revision(3, day=5, month=3), invalid)
    harness.crash()
    harness.deliver(
        make_revision(4, month=1),
        make_revision(5, day=6, month=2),
        make_revision(6, month=3),
        invalid,
    )

    revised_df = corrections.read_revised_records(spark, harness.target)
    assert collect_tuples(revised_df, "month", "revision_id") == [(2, 5), (3, 3)]
    assert corrections.read_rejected_revisions(spark, harness.target).count() == 1


def test_intake_deduplicates_year_old_reports_after_compaction(
    spark, feed_for, monkeypatch
):
    monkeypatch.setattr(sinks, "WRITES_PER_COMPACTION", 2)
    original_reports = [
        make_flight(1),
        make_flight(2, lag=25),
        make_flight(3, outcome=None),
    ]
    harness = feed_for(intake.take_in)

    harness.deliver(*original_reports, make_flight(4, due=9000))
    harness.deliver(make_flight(5))
    harness.crash()
    harness.deliver(*original_reports)

    accepted_df = intake.read_accepted_reports(spark, harness.target)
    assert collect_tuples(accepted_df, "flight_id") == [(1,), (4,), (5,)]
    assert len(accepted_df.inputFiles()) == 2
    rejected_df = intake.read_rejected_reports(spark, harness.target)
    assert collect_tuples(rejected_df, "flight_id", "intake_status") == [
        (2, "overdue"),
        (3, "invalid"),
    ]


def test_monthly_aggregates_count_each_flight_once(spark, feed_for, awkward):
    job = partial(
        monthly.maintain_monthly_records,
        carriers=tables.carriers(spark, awkward.folder),
        airports=tables.airports(spark, awkward.folder),
    )
    harness = feed_for(job)

    harness.deliver(make_flight(1), make_flight(2, due=24))
    harness.crash()
    harness.deliver(
        make_flight(1), make_flight(3, lag=900, nas_delay=10, weather_delay=30)
    )

    monthly_df = monthly.read_monthly_records(spark, harness.target)
    assert collect_tuples(monthly_df, "month", "arr_flights", "nas_ct") == [
        (1, 2, 0.25),
        (2, 1, 0),
    ]


def test_crash_between_aggregate_and_dedup_state_commits_does_not_double_count(
    spark, feed_for
):
    harness = feed_for(monitors.monitor_airport_hours)
    with stopped_before_commit_to("counted"):
        harness.deliver(make_flight(1))

    harness.deliver(make_flight(1), make_flight(2))

    assert collect_tuples(
        monitors.read_airport_hours(spark, harness.target), "flights"
    ) == [(2,)]


def test_alert_is_retracted_when_on_time_flights_are_reported(spark, feed_for):
    harness = feed_for(monitors.alert_on_airlines)
    delayed_flights = [make_flight(flight_id) for flight_id in range(3)]

    harness.deliver(*delayed_flights)
    alerts_df = monitors.read_airline_alerts(spark, harness.target)
    assert collect_tuples(alerts_df, "window_start") == [(at(-2),), (at(-1),), (at(0),)]

    harness.crash()
    harness.deliver(
        *delayed_flights,
        make_flight(3, due=1, arr_delay=0),
        make_flight(4, due=2, arr_delay=0)
    )
    alerts_df = monitors.read_airline_alerts(spark, harness.target)
    actual = collect_tuples(alerts_df, "window_start", "flights", "delay_category")
    assert actual == [(at(-2), 3, "Severe"), (at(-1), 4, "High")]


def test_late_report_merges_two_episodes_across_midnight(spark, feed_for):
    harness = feed_for(episodes.track_episodes)

    harness.deliver(
        make_flight(1, due=23.5), make_flight(2, due=25.5), make_flight(3, due=26.5001)
    )
    assert episodes.read_episodes(spark, harness.target).isEmpty()

    harness.crash()
    harness.deliver(make_flight(4, due=24.5, lag=20, outcome="cancelled"))
    actual = collect_tuples(episodes.read_episodes(spark, harness.target))
    assert actual == [("NOR", at(23.5), at(25.5), 2, 1, 60)]


def test_flights_are_paired_regardless_of_report_order(spark, feed_for):
    outbound_flights = [
        make_flight(n, due=due, inbound_flight_id=1)
        for n, due in ((2, 12), (3, 12.01), (4, 0))
    ]
    harness = feed_for(turnarounds.store_delay_pairs)

    harness.deliver(*outbound_flights)
    harness.deliver(make_flight(1, lag=24, arr_delay=50))
    harness.crash()
    harness.deliver(*outbound_flights)

    pairs_df = turnarounds.read_delay_pairs(spark, harness.target)
    assert collect_tuples(pairs_df, "flight_id", "recovered_mins") == [(2, 20)]


def test_status_board_keeps_latest_flights_regardless_of_report_order(spark, feed_for):
    harness = feed_for(partial(status_board.maintain_board, recent_flights=2))

    harness.deliver(
        make_flight(1, due=5, arr_delay=40), make_flight(2, due=3, arr_delay=900)
    )
    harness.crash()
    harness.deliver(
        make_flight(3, due=3, arr_delay=0), make_flight(4, due=1, arr_delay=900)
    )

    board_df = status_board.read_status_board(spark, harness.target)
    assert collect_tuples(board_df) == [("NOR", at(5), 2, 1, 20, "High")]
