import pytest

from onblock.schema import INT, STRING, build_schema
from onblock.sources.parquet import (
    MAX_OPEN_FILES,
    WriteVerificationError,
    verify_write,
    write_table,
)
from tests.helpers import collect_tuples
from tests.samples import table

DECLARED_SCHEMA = build_schema(year=INT, amount=INT)


@pytest.fixture
def stored(spark, folder):
    write_table(
        table(spark, "year int, amount int", [(None, 1), (None, 2)]), folder, "year"
    )
    return folder


def test_all_null_partition_column_keeps_its_type(spark, stored):
    result = verify_write(spark, stored, DECLARED_SCHEMA, rows_written=2, sample_rows=1)

    assert (result.rows, result.schema["year"].dataType, len(result.sample)) == (
        2,
        INT,
        1,
    )


@pytest.mark.parametrize("rows_written", [1, 3])
def test_verify_write_detects_row_count_mismatch(spark, stored, rows_written):
    with pytest.raises(WriteVerificationError, match="holds 2 rows"):
        verify_write(spark, stored, DECLARED_SCHEMA, rows_written)


def test_verify_write_detects_type_mismatch(spark, stored):
    with pytest.raises(WriteVerificationError, match="amount"):
        verify_write(
            spark, stored, build_schema(year=INT, amount=STRING), rows_written=2
        )


def test_task_writes_each_row_once_when_partitions_exceed_max_open_files(spark, folder):
    rows = [(amount % (MAX_OPEN_FILES + 3) or None, amount) for amount in range(100)]
    df = table(spark, "year int, amount int", rows).coalesce(1)

    assert write_table(df, folder, "year") == 100
    assert collect_tuples(
        spark.read.parquet(folder), "year", "amount"
    ) == collect_tuples(df)
