from onblock.operators.latest import max_row_per_key
from tests.helpers import collect_tuples
from tests.samples import table


def test_max_row_per_key_takes_all_columns_from_same_row(spark):
    versions = [
        ("k", 1, "z", 9),
        ("k", 2, None, 8),
        ("k", 2, "a", None),
        ("k", 2, "a", None),
    ]
    df = table(spark, "key string, version int, name string, amount int", versions)

    actual = collect_tuples(
        max_row_per_key(df, ["key"], ["version"], count_as="versions")
    )

    assert actual == [("k", 2, "a", None, 4)]
