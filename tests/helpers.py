"""Test helpers for comparing results, inspecting plans and files, and injecting failures."""

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onblock.sources.versioned import StagedChange, Snapshot, VersionedTable
from tests.awkward import SCHEMAS


class Dataset:
    """A directory of Parquet input tables, registered as DuckDB views."""

    def __init__(self, folder):
        self.folder = str(folder)
        self._duckdb = duckdb.connect()
        self._duckdb.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            self._duckdb.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{self.folder}/{table}.parquet'"
            )

    def sql(self, query: str) -> pa.Table:
        return self._duckdb.sql(query).to_arrow_table()

    def rows(self, query: str) -> list[dict]:
        return self.sql(query).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)), key=_sort_key
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    left = actual.toArrow()
    right = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _column_types(left) == _column_types(right)
    assert left.num_rows == right.num_rows
    sort_fields = sorted(
        left.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    names = [field.name for field in sort_fields]
    for left_row, right_row in zip(
        _sorted_rows(left, names), _sorted_rows(right, names)
    ):
        assert all(
            map(_values_match, left_row, right_row)
        ), f"{names}\n{left_row}\n{right_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, this is the final plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_data_files(folder: str | Path) -> set[Path]:
    """List Parquet files under ``folder`` recursively. Every write produces new file names."""
    return set(Path(folder).rglob("*.parquet"))


def failing(rows: DataFrame, where: str = "true") -> DataFrame:
    """Return ``rows`` with a task failure injected on any row matching ``where``."""
    error = F.raise_error(F.lit("made-up failure"))
    runtime_guard = F.spark_partition_id() >= 0
    return rows.repartition(2).filter(
        F.when(F.expr(where) & runtime_guard, error).isNull()
    )


@contextmanager
def stopped_before_commit_to(table_name: str) -> Iterator[None]:
    """Inject a failure before committing to ``table_name`` and assert that the block raises it."""
    original_commit = VersionedTable.commit

    def commit_or_fail(table: VersionedTable, change: StagedChange) -> Snapshot:
        if table.root.endswith(f"/{table_name}"):
            raise OSError("made-up failure")
        return original_commit(table, change)

    with patch.object(VersionedTable, "commit", commit_or_fail):
        with pytest.raises(Exception, match="made-up failure"):
            yield


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@dataclass(frozen=True)
class Task:
    """Record counts and peak execution memory (in bytes) for a completed Spark task."""

    stage: int
    scanned: int
    received: int
    shuffled: int
    written: int
    memory: int


@contextmanager
def logged_tasks(spark: SparkSession, folder: Path) -> Iterator[list[Task]]:
    """Log Spark events to a new ``folder`` and fill the yielded list with task metrics on exit."""
    folder.mkdir()
    jvm = spark._jvm
    context = spark._jsc.sc()
    tasks = []
    log_conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf.set("spark.eventLog.rolling.enabled", "false"),
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield tasks
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if metrics := event.get("Task Metrics"):
            tasks.append(
                Task(
                    event["Stage ID"],
                    metrics["Input Metrics"]["Records Read"],
                    metrics["Shuffle Read Metrics"]["Total Records Read"],
                    metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
                    metrics["Output Metrics"]["Records Written"],
                    metrics["Peak Execution Memory"],
                )
            )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table, names: list[str]) -> list[tuple]:
    return sorted(zip(*(table[name].to_pylist() for name in names)), key=_sort_key)


def _sort_key(row: tuple) -> list[tuple]:
    def to_comparable(value: float | str | date | datetime | None) -> tuple:
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (0,) if value is None else (1, value)

    return [to_comparable(value) for value in row]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return found == wanted
