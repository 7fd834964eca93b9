from pyspark.sql import functions as F

from onblock.models.logistic import fit_and_score
from tests.helpers import collect_tuples
from tests.samples import table


def compute_scores(spark, labels):
    rows = [(row_id, 1.0, label) for row_id, label in enumerate([*labels, True])]
    examples_df = table(spark, "id int, feature double, label boolean", rows)
    scored_df = fit_and_score(
        examples_df, ["id"], "label", F.col("id") < len(labels), "score"
    )
    return collect_tuples(scored_df, "score")


def test_returns_no_scores_without_training_rows(spark):
    assert compute_scores(spark, []) == []


def test_single_class_training_set_returns_smoothed_probability(spark):
    assert compute_scores(spark, [False, False]) == [(0.25,)]
