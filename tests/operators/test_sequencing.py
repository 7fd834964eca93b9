import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from onblock.operators.sequencing import with_running_count_and_successor
from tests.helpers import assert_same_rows
from tests.samples import table


@pytest.mark.parametrize("slices", [1, 7, 40])
def test_sliced_computation_matches_single_window_per_key(spark, slices):
    rows_per_key = {None: 30, "a": 1, "hot": 200, "m": 2, "n": 3, "z": 25}
    rows = [
        (key, step, step % 3 > 0)
        for key, row_count in rows_per_key.items()
        for step in range(row_count)
    ]
    df = table(spark, "key string, step int, counts boolean", rows)
    key_window = Window.partitionBy("key").orderBy("step")

    sequenced_df = with_running_count_and_successor(
        df, ["key"], ["step"], F.col("counts"), ["step"], slices
    )

    expected_columns = {
        "running_count": F.count_if("counts").over(key_window),
        "successor": F.lead("step").over(key_window),
    }
    actual_df = sequenced_df.withColumn("successor", F.col("successor.step"))
    assert_same_rows(actual_df, df.withColumns(expected_columns))
