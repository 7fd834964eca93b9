"""Lookup joins that measure the lookup's size before deciding whether to broadcast it.

A lookup above the broadcast limit falls back to a shuffle join. `join_skew_aware` then salts hot
keys, while `as_lookup` and `broadcast_if_small` leave skew handling to adaptive query execution.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from onblock.functions.columns import ColumnOrName, row_sum
from onblock.functions.numbers import zero_if_null
from onblock.session import get_shuffle_partitions
from onblock.sources.scratch import ScratchSpace

BROADCAST_LIMIT_CONF = "spark.onblock.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Spark stores each field in eight bytes, with an overhead of about two fields per row.
_FIELD_BYTES = 8


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup with its row ``count`` and estimated in-memory ``size`` in bytes."""

    rows: DataFrame
    count: int
    size: int
    scratch: ScratchSpace

    @classmethod
    def of(cls, rows: DataFrame, scratch: ScratchSpace | None = None) -> Self:
        """Materialize ``rows`` and collect their count and size in a single pass."""
        scratch = scratch or ScratchSpace(rows.sparkSession)
        materialized, metrics = scratch.store_and_measure(
            rows, count=F.count("*"), size=estimate_size_bytes(rows)
        )
        return cls(materialized, metrics["count"], metrics["size"], scratch)

    def select(self, *columns: ColumnOrName) -> Self:
        """Return a copy of the lookup with fewer or renamed columns."""
        return replace(self, rows=self.rows.select(*columns))

    def hinted(self) -> DataFrame:
        """Return the rows with a broadcast or sort-merge join hint, depending on their size."""
        return with_join_hint(self.rows, self.size)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Estimate a materialized lookup's size and mark it for broadcast if it is within the limit."""
    return with_join_hint(lookup, lookup.agg(estimate_size_bytes(lookup)).first()[0])


def as_lookup(rows: DataFrame) -> DataFrame:
    """Materialize and measure ``rows`` in a single pass, then hint them as `broadcast_if_small` does."""
    return LookupTable.of(rows).hinted()


def join_skew_aware(
    rows: DataFrame, lookup: LookupTable, key: str, how: str = "inner"
) -> DataFrame:
    """Join possibly skewed ``rows`` by broadcasting ``lookup``, or with `join_salted` if it is too large."""
    if _can_broadcast(rows.sparkSession, lookup.size):
        return rows.join(F.broadcast(lookup.rows), key, how)
    return join_salted(rows, lookup.rows, key, how, lookup.scratch)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting hot keys to spread them across tasks.

    Each key gets enough salt buckets to hold about half an average shuffle partition of ``rows``
    per bucket. Its ``lookup`` rows are replicated to every bucket. ``rows`` is read twice.
    """
    spark = rows.sparkSession
    key_counts, metrics = (scratch or ScratchSpace(spark)).store_and_measure(
        rows.groupBy(F.col(key).alias("hot_key")).count(),
        rows=zero_if_null(F.sum("count")),
    )
    rows_per_bucket = metrics["rows"] // (2 * get_shuffle_partitions(spark)) + 1
    # Safe to broadcast: fewer than two keys per shuffle partition can exceed this threshold.
    hot_keys = F.broadcast(
        key_counts.filter(F.col("count") > rows_per_bucket).select(
            "hot_key", F.ceil(F.col("count") / rows_per_bucket).alias("hot_lanes")
        )
    )
    num_buckets = F.coalesce("hot_lanes", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_hot_keys = df.join(
            hot_keys, F.col(key).eqNullSafe(F.col("hot_key")), "left"
        )
        return with_hot_keys.select(*df.columns, salt.alias("hot_lane"))

    salted_rows = add_salt(rows, F.pmod(F.xxhash64(*rows.columns), num_buckets))
    replicated_lookup = add_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_rows.join(
        replicated_lookup.hint("merge"), [key, "hot_lane"], how
    ).drop("hot_lane")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` columns using null-safe equality."""
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def estimate_size_bytes(rows: DataFrame) -> Column:
    """Return an aggregate estimating the uncompressed size, which Parquet file sizes do not reflect."""
    if not all(isinstance(field.dataType, AtomicType) for field in rows.schema):
        raise TypeError("only lookups without nested columns can be measured")
    variable_bytes = [
        zero_if_null(F.octet_length(field.name))
        for field in rows.schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    fixed_bytes = F.lit(_FIELD_BYTES * (len(rows.columns) + 2))
    return zero_if_null(F.sum(row_sum([fixed_bytes, *variable_bytes])))


def with_join_hint(lookup: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast or sort-merge join hint, given the lookup's size from `estimate_size_bytes`."""
    should_broadcast = _can_broadcast(lookup.sparkSession, size_bytes)
    return F.broadcast(lookup) if should_broadcast else lookup.hint("merge")


def broadcast_limit(spark: SparkSession) -> int:
    """Return the largest estimated size to broadcast, in bytes; negative if broadcasting is disabled."""
    broadcast_enabled = not spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return (
        int(spark.conf.get(BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_LIMIT_BYTES)))
        if broadcast_enabled
        else -1
    )


def _can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    return size_bytes <= broadcast_limit(spark)
