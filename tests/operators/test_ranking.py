from onblock.operators.ranking import dense_rank_distributed, rank_few, value_positions
from tests.helpers import collect_tuples
from tests.samples import table


def test_ties_leave_gaps_in_ranks_but_not_in_dense_ranks(spark):
    df = table(spark, "name string, delay double", zip("abcd", [5.0, 7.5, 7.5, 9.0]))

    ranked_df = dense_rank_distributed(
        rank_few(df, "best_first", "delay"), "worst_first", "delay"
    )

    actual = collect_tuples(ranked_df.drop("delay"))
    assert actual == [("a", 1, 3), ("b", 2, 2), ("c", 2, 2), ("d", 4, 1)]


def test_positions_are_counted_across_blocks_and_within_groups(spark):
    values = [-250.5, -0.01, 0.0, 99.99, 100.0, 100.01, 7e15, 1e300]
    histogram = [
        (group, value, count)
        for group in (None, "a")
        for count, value in enumerate(values, 1)
    ]
    histogram_df = table(
        spark, "group string, value double, row_count bigint", histogram
    )

    actual = collect_tuples(value_positions(histogram_df, "value", ["group"]))

    assert actual == [
        (group, value, sum(range(count + 1, 9)), 36)
        for group, value, count in histogram
    ]
