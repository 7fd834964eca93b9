import pytest

from onblock.operators.joins import (
    BROADCAST_LIMIT_CONF,
    as_lookup,
    broadcast_if_small,
    join_null_safe,
    join_salted,
)
from tests.helpers import get_physical_plan, settings, collect_tuples
from tests.samples import table


@pytest.mark.parametrize("prepare", [broadcast_if_small, as_lookup])
@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHash"), (10**4, "SortMerge")]
)
def test_broadcasts_lookup_only_if_uncompressed_size_is_within_limit(
    spark, prepare, limit, join
):
    lookup_df = table(
        spark, "id bigint, name string", [(n, "x" * 2000) for n in range(10)]
    )

    with settings(spark, {BROADCAST_LIMIT_CONF: str(limit)}):
        joined_df = spark.range(10**7).join(prepare(lookup_df), "id", "left")

    assert join in get_physical_plan(joined_df)


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark):
    facts_df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS id", "uuid() AS payload"
    )
    low_threshold_conf = {
        BROADCAST_LIMIT_CONF: "1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }

    with settings(spark, low_threshold_conf):
        joined_df = facts_df.join(as_lookup(spark.range(1000)), "id", "left")
        assert joined_df.toArrow().num_rows == 60_000

    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined_df)


def test_does_not_broadcast_when_auto_broadcast_is_disabled(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            spark.range(9).join(broadcast_if_small(spark.range(3)), "id")
        )

    assert "Broadcast" not in plan


def test_raises_when_lookup_size_cannot_be_estimated(spark):
    with pytest.raises(TypeError):
        broadcast_if_small(table(spark, "ids array<int>", [([1],)]))


def test_null_safe_join_matches_null_keys(spark):
    left_df = table(spark, "key string, a int", [(None, 1), ("", 2)])
    right_df = table(spark, "key string, b int", [(None, 3)])

    assert collect_tuples(join_null_safe(left_df, right_df, ["key"], "left")) == [
        (None, 1, 3),
        ("", 2, None),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_with_skewed_and_null_keys(spark, how):
    facts_df = table(
        spark, "key int, n int", [([0, None, n][n % 3], n) for n in range(300)]
    )
    lookup_df = table(
        spark, "key int, name string", [(0, "a"), (0, "b"), (2, "c"), (None, "d")]
    )

    salted_df = join_salted(facts_df, lookup_df, "key", how)

    assert collect_tuples(salted_df) == collect_tuples(
        facts_df.join(lookup_df, "key", how)
    )
