from pyspark.sql import functions as F

from onblock.operators.sketching import aggregate_in_tiers
from tests.helpers import collect_tuples


def test_final_merge_combines_one_partial_aggregate_per_task_group_without_data_loss(
    spark,
):
    df = spark.range(200, numPartitions=20).withColumn("key", F.col("id") % 2)
    aggregates = {
        "rows": (F.count("*"), F.sum),
        "merged": (F.count("*"), F.count),
        "sketch": (F.hll_sketch_agg("id"), F.hll_union_agg),
    }

    result_df = aggregate_in_tiers(df, ["key"], aggregates, tasks_per_merge=5)

    actual = collect_tuples(
        result_df.withColumn("sketch", F.hll_sketch_estimate("sketch"))
    )
    assert actual == [(0, 100, 4, 100), (1, 100, 4, 100)]
