"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

import tempfile
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from onblock.functions.columns import alias_columns
from onblock.session import is_local_mode
from onblock.sources import files
from onblock.sources.parquet import overwrite_and_read

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="onblock-"))
    return sc.getCheckpointDir()


def temporary_folder(spark: SparkSession, label: str) -> files.TempFolder:
    """Create an empty folder on shared storage that is deleted when its ``with`` block exits."""
    return files.TempFolder(spark, get_checkpoint_dir(spark), f"onblock-{label}")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return temporary_folder(spark, label).path


class ScratchSpace:
    """Intermediate tables that are deleted together, by `free` or when a ``with`` block exits.

    Materializing truncates lineage, survives executor loss and gives the optimizer size statistics.
    """

    def __init__(self, spark: SparkSession):
        self._folder = temporary_folder(spark, "step")
        self._numbers = count()

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and return the stored table."""
        return overwrite_and_read(rows, f"{self._folder.path}/{next(self._numbers)}")

    def store_and_measure(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Call `store` and collect table-level aggregate ``metrics`` in the same pass."""
        observation = Observation()
        return (
            self.store(rows.observe(observation, *alias_columns(metrics))),
            observation.get,
        )

    def free(self) -> None:
        """Delete the stored tables; they must not be read afterwards."""
        self._folder.remove()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.free()


@contextmanager
def passes(spark: SparkSession) -> Iterator[Iterator[ScratchSpace]]:
    """Provide a `ScratchSpace` per iteration, for loops that read only the previous one's output.

    At most two are on disk at a time, and all are deleted on exit, so store the result elsewhere.
    """
    active_spaces: deque[ScratchSpace] = deque()

    def rotate_scratch_spaces() -> Iterator[ScratchSpace]:
        while True:
            if len(active_spaces) == 2:
                active_spaces.popleft().free()
            active_spaces.append(ScratchSpace(spark))
            yield active_spaces[-1]

    try:
        yield rotate_scratch_spaces()
    finally:
        for scratch in active_spaces:
            scratch.free()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with `ScratchSpace.store`, keeping them until the application exits."""
    return ScratchSpace(rows.sparkSession).store(rows)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also collect table-level aggregate ``metrics`` in the same pass."""
    return ScratchSpace(rows.sparkSession).store_and_measure(rows, **metrics)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
