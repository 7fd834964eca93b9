"""Plain Parquet tables: writes with row counts, explicit-schema reads and write verification."""

import logging
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StructType

from onblock.session import SharedConfigDefault
from onblock.sources import files

log = logging.getLogger(__name__)

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 24
ROW_GROUP_BYTES = 8 * 1024 * 1024

_OPEN_FILES_DEFAULT = SharedConfigDefault(OPEN_FILES_SETTING)


class WriteVerificationError(RuntimeError):
    """A stored table does not match the expected schema or row count."""


@dataclass(frozen=True)
class WriteVerificationResult:
    """The row count, schema and sample rows read back from a stored table."""

    rows: int
    schema: StructType
    sample: list[Row]


def write_files(
    rows: DataFrame,
    folder: str,
    partition_by: str | None,
    mode: str = "error",
    **options: str,
) -> None:
    """Write ``rows`` as Parquet, partitioned by ``partition_by`` if given.

    By default, a task buffers all its rows, uncompressed, to sort them by partition. Concurrent
    writers instead keep one file open per partition and buffer one small, compressed row group for
    each. A task falls back to sorting its remaining rows only if it reaches `MAX_OPEN_FILES`.
    """
    writer = rows.write.mode(mode).options(**options)
    if not partition_by:
        writer.parquet(folder)
        return
    with _OPEN_FILES_DEFAULT.applied_to(rows.sparkSession, MAX_OPEN_FILES):
        writer.option("parquet.block.size", ROW_GROUP_BYTES)
        writer.parquet(folder, partitionBy=partition_by)


def write_table(
    rows: DataFrame,
    folder: str,
    partition_by: str | None = None,
    keep_other_partitions: bool = False,
) -> int:
    """Overwrite the table in ``folder`` and return the row count observed during the write.

    With ``keep_other_partitions``, only the partitions present in ``rows`` are overwritten.
    """
    observation = Observation()
    observed_df = rows.observe(observation, F.count("*").alias("rows"))
    overwrite_mode = "dynamic" if keep_other_partitions else "static"
    write_files(
        observed_df,
        folder,
        partition_by,
        "overwrite",
        partitionOverwriteMode=overwrite_mode,
    )
    return observation.get["rows"]


def is_streamed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` is a streaming sink, where readers see only files in its log."""
    return files.exists(spark, f"{folder}/_spark_metadata")


def read_table(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a table with the types and column order of ``schema``, regardless of partitioning."""
    df = spark.read.schema(schema).parquet(folder)
    return df if df.columns == schema.names else df.select(*schema.names)


def overwrite_and_read(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite the table in ``folder`` and read it back."""
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins and unions with it are pruned."""
    return spark.createDataFrame([], schema).filter(F.lit(False))


def read_with_inferred_schema(
    spark: SparkSession, folder: str, fallback_schema: StructType
) -> DataFrame:
    """Read a table, inferring the schema from its files.

    ``fallback_schema`` supplies only what cannot be inferred: the columns of a table without
    files, and the type of an all-null partition column.
    """
    try:
        df = spark.read.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return read_table(spark, folder, fallback_schema)
    null_type_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NullType)
    ]
    return df.withColumns(
        {name: df[name].cast(fallback_schema[name].dataType) for name in null_type_cols}
    )


def verify_write(
    spark: SparkSession,
    folder: str,
    expected_schema: StructType,
    rows_written: int,
    sample_rows: int = 0,
    at_least: bool = False,
) -> WriteVerificationResult:
    """Check that a stored table has the expected schema and row count.

    ``at_least`` allows extra rows, from partitions that the write did not overwrite.
    """
    df = read_with_inferred_schema(spark, folder, expected_schema)
    expected_dtypes = {
        (field.name, field.dataType.simpleString()) for field in expected_schema
    }
    if schema_diff := expected_dtypes.symmetric_difference(df.dtypes):
        raise WriteVerificationError(
            f"{folder} differs from its declared schema in {sorted(schema_diff)}"
        )
    result = WriteVerificationResult(
        df.count(), df.schema, df.take(sample_rows) if sample_rows else []
    )
    if result.rows < rows_written or (result.rows > rows_written and not at_least):
        raise WriteVerificationError(
            f"{folder} holds {result.rows} rows, but {rows_written} were written"
        )
    log.info(
        "read back %d rows from %s: %s",
        result.rows,
        folder,
        result.schema.simpleString(),
    )
    for row in result.sample:
        log.info("sample: %s", row)
    return result
