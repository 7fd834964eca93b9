import pytest

from tests.helpers import collect_dicts, collect_tuples
from tests.samples import NAN, make_record, silver


def test_computes_rates_and_shares_for_typical_record(spark):
    measures = {
        "arr_flights": 300.0,
        "arr_del15": 50.0,
        "arr_cancelled": 2.0,
        "arr_delay": 3500.0,
    }
    cause_minutes = {
        "carrier_delay": 1000.0,
        "nas_delay": 500.0,
        "late_aircraft_delay": 2000.0,
    }

    [row] = collect_dicts(silver(spark, make_record(**measures, **cause_minutes)))

    expected = {
        "on_time_pct": 83.33,
        "cancellation_rate": 0.67,
        "avg_delay_per_flight": 11.67,
        "delay_category": "Medium",
        "dominant_cause": "Late Aircraft",
        "pct_carrier_delay": 28.57,
        "pct_weather_delay": 0,
        "pct_nas_delay": 14.29,
        "pct_late_aircraft_delay": 57.14,
    }
    assert {name: row[name] for name in expected} == expected


def test_severity_uses_rounded_delay(spark):
    severity_by_delay = {
        -100: "Low",
        1998: "Low",
        1999: "Medium",
        3998: "Medium",
        4000: "High",
        6000: "Severe",
    }
    records = [
        make_record(arr_flights=200.0, arr_delay=float(minutes))
        for minutes in severity_by_delay
    ]

    assert (
        dict(collect_tuples(silver(spark, *records), "arr_delay", "delay_category"))
        == severity_by_delay
    )


@pytest.mark.parametrize(
    ("largest", "expected"),
    [
        ([], "Late Aircraft"),
        (["carrier", "late_aircraft"], "Late Aircraft"),
        (["nas", "carrier"], "Carrier"),
        (["weather", "nas"], "NAS"),
        (["security", "weather"], "Weather"),
        (["security"], "Security"),
    ],
)
def test_dominant_cause_breaks_ties_in_published_order(spark, largest, expected):
    cause_minutes = {
        "carrier_delay": None,
        **{f"{cause}_delay": 9.0 for cause in largest},
    }

    assert collect_tuples(
        silver(spark, make_record(**cause_minutes)), "dominant_cause"
    ) == [(expected,)]


def test_shares_are_zero_without_delay_and_otherwise_not_clamped(spark):
    records = [make_record(arr_delay=minutes) for minutes in (None, NAN, -10.0, 600.0)]

    assert collect_tuples(silver(spark, *records), "pct_carrier_delay") == [
        (0,),
        (0,),
        (0,),
        (200,),
    ]


def test_silver_keeps_only_records_with_positive_flight_count(spark):
    records = [
        make_record(arr_flights=flight_count)
        for flight_count in (None, NAN, 0.0, -3.0, 0.5)
    ]

    assert collect_tuples(silver(spark, *records), "arr_flights") == [(0.5,)]
