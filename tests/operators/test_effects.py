from random import Random

import numpy as np
import pytest

from onblock.operators.effects import fit_two_way_effects
from tests.helpers import collect_tuples
from tests.samples import table


def test_fit_matches_least_squares_for_sparsely_connected_and_disconnected_groups(
    spark,
):
    rng = Random(1)
    chained_pairs = [(f"f{i}", f"m{i + offset}") for i in range(5) for offset in (0, 1)]
    disconnected_pairs = [
        (level_a, level_b) for level_a in ("x", "y") for level_b in ("p", "q", "r")
    ]
    cells = [
        (*pair, 10 ** rng.uniform(0, 4), 40 * rng.random())
        for pair in chained_pairs + disconnected_pairs
    ]
    cells_df = table(
        spark, "few string, many string, weight double, outcome double", cells
    )

    effects = dict(
        collect_tuples(
            fit_two_way_effects(cells_df, "few", "many", 1e-7), "code", "effect"
        )
    )

    design_matrix = np.array(
        [[code in cell[:2] for code in effects] for cell in cells], dtype=float
    )
    weights, outcomes = np.array([cell[2:] for cell in cells]).T
    sqrt_weights = np.sqrt(weights)
    coefficients, *_ = np.linalg.lstsq(
        design_matrix * sqrt_weights[:, None], outcomes * sqrt_weights
    )
    fitted = np.average(outcomes, weights=weights) + design_matrix @ list(
        effects.values()
    )
    assert fitted == pytest.approx(design_matrix @ coefficients, abs=1e-3)
