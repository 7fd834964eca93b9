from random import Random

from onblock.models.queries import detect_delay_regime_changes
from onblock.models.regimes import detect_level_shifts
from tests.helpers import collect_dicts, collect_tuples
from tests.samples import make_record, silver


def test_detects_level_shifts_and_ignores_seasonality_transients_and_network_trends(
    spark,
):
    rng = Random(1)
    delay_multipliers = {
        "worse": lambda period: 1.8 if period >= 201704 else 1,
        "better": lambda period: 0.6 if period >= 201810 else 1,
        "seasonal": lambda period: 3 if period % 100 in (6, 7, 8) else 1,
        "spike": lambda period: 40 if period == 201705 else 1,
        "spell": lambda period: 3 if 201701 <= period <= 201706 else 1,
        **{f"steady {n}": lambda _: 1 for n in range(15)},
    }
    records = [
        make_record(
            airport=airport,
            year=year,
            month=month,
            arr_delay=multiplier(year * 100 + month)
            * (year - 2010)
            * rng.uniform(90, 110),
        )
        for airport, multiplier in delay_multipliers.items()
        for year in range(2013, 2023)
        for month in range(1, 13)
    ]

    shifts_df = detect_level_shifts(silver(spark, *records))

    actual = collect_tuples(shifts_df, "airport", "direction", "change_period")
    assert actual == [("better", "better", 201810), ("worse", "worse", 201704)]


def test_every_shift_has_at_least_twelve_months_before_and_after(
    spark, dataset, sample
):
    shifts = collect_dicts(detect_delay_regime_changes(spark, dataset.folder))

    assert shifts or dataset is not sample
    for shift in shifts:
        assert min(shift["months_before"], shift["months_after"]) >= 12
        assert (shift["shift_pct"] > 0) == (shift["direction"] == "worse")
