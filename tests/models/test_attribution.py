from collections import Counter

import pytest

from onblock.models.queries import airline_airport_effects
from onblock.plans.duckdb_sql import SILVER_ROWS
from tests.helpers import collect_dicts


def test_mean_residual_is_zero_for_every_airline_and_airport(spark, dataset):
    records = dataset.rows(f"""SELECT carrier, airport, arr_flights, arr_delay,
                   sum(arr_delay) OVER () / sum(arr_flights) OVER () AS overall
            FROM {SILVER_ROWS} WHERE carrier IS NOT NULL AND airport IS NOT NULL""")

    effects = collect_dicts(airline_airport_effects(spark, dataset.folder))

    effects_by_group = {(row["dimension"], row["code"]): row for row in effects}
    flights = Counter()
    actual_minutes = Counter()
    fitted_minutes = Counter()
    for record in records:
        groups = [
            (dimension, record[dimension]) for dimension in ("carrier", "airport")
        ]
        fitted_delay = record["overall"] + sum(
            effects_by_group[group]["effect"] for group in groups
        )
        for group in groups:
            flights[group] += record["arr_flights"]
            actual_minutes[group] += record["arr_delay"]
            fitted_minutes[group] += record["arr_flights"] * fitted_delay
    assert len(effects) == len(flights)
    for group, row in effects_by_group.items():
        assert row["total_flights"] == pytest.approx(flights[group])
        assert row["raw_delay"] == pytest.approx(actual_minutes[group] / flights[group])
        assert row["raw_delay"] == pytest.approx(
            fitted_minutes[group] / flights[group], abs=0.01
        )
    airport_effects = [row for row in effects if row["dimension"] == "airport"]
    weighted_effect_sum = sum(
        row["effect"] * row["total_flights"] for row in airport_effects
    )
    assert weighted_effect_sum == pytest.approx(0, abs=1)
