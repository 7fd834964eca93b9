"""Tests that monitors never drop late or out-of-order events."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from onblock.streaming import episodes, monitors, turnarounds
from tests.helpers import collect_tuples
from tests.samples import at, make_flight, make_record, silver

# Monitor name -> (job, output reader, SQL expression that sums to the number of flights counted).
MONITORS = {
    "hours": (monitors.monitor_airport_hours, monitors.read_airport_hours, "flights"),
    "days": (monitors.compare_with_baseline, monitors.read_airport_days, "flights"),
    "alerts": (
        partial(monitors.alert_on_airlines, min_flights=1),
        monitors.read_airline_alerts,
        "flights / 3",
    ),
    "episodes": (
        episodes.track_episodes,
        partial(episodes.read_episodes, min_flights=1),
        "late_flights",
    ),
}


def test_current_flights_are_counted_after_far_future_cancellation(spark, feed_for):
    harness = feed_for(monitors.monitor_airport_hours)

    harness.deliver(make_flight(1, due=500, lag=-500, outcome="cancelled"))
    harness.deliver(make_flight(2))
    harness.deliver(make_flight(3, lag=24))

    hourly_df = monitors.read_airport_hours(spark, harness.target)
    assert collect_tuples(hourly_df, "window_start", "flights") == [
        (at(0), 2),
        (at(500), 1),
    ]


@pytest.mark.parametrize("name", MONITORS)
def test_all_flights_are_counted_after_far_future_event_time(spark, feed_for, name):
    job, read_output, flight_count_expr = MONITORS[name]
    harness = feed_for(
        partial(job, silver=silver(spark, make_record())) if name == "days" else job
    )

    harness.deliver(make_flight(1), make_flight(2, due=9000))
    harness.deliver(make_flight(3, due=1))
    harness.deliver(make_flight(1), make_flight(4, due=2), make_flight(5, due=-9000))

    assert read_output(spark, harness.target).agg(
        F.sum(F.expr(flight_count_expr))
    ).first()[0] == pytest.approx(5)


def test_flights_are_paired_after_far_future_event_time(spark, feed_for):
    harness = feed_for(turnarounds.store_delay_pairs)

    harness.deliver(make_flight(1, due=20), make_flight(2, due=9000))
    harness.deliver(make_flight(4, due=40, inbound_flight_id=3))
    harness.deliver(make_flight(3, due=30, inbound_flight_id=1))

    pairs_df = turnarounds.read_delay_pairs(spark, harness.target)
    assert collect_tuples(pairs_df, "flight_id", "inbound_flight_id") == [
        (3, 1),
        (4, 3),
    ]
