import pytest

from onblock.analytics.queries import airport_delay_spread_score
from tests.brute_force import exact_pagerank
from tests.helpers import collect_tuples


def test_spread_scores_match_exact_pagerank(spark, dataset):
    rows = dataset.rows(
        """SELECT airport, origin, late_aircraft_delay FROM (SELECT DISTINCT * FROM flight_arrivals)
           WHERE late_aircraft_delay > 0 AND origin <> airport"""
    )
    edges = [tuple(row.values()) for row in rows]

    actual = collect_tuples(airport_delay_spread_score(spark, dataset.folder))

    assert actual == [
        (
            airport,
            sum(minutes for _, origin, minutes in edges if origin == airport),
            sum(minutes for destination, _, minutes in edges if destination == airport),
            pytest.approx(score, rel=1e-3),
        )
        for airport, score in exact_pagerank(edges).items()
    ]
