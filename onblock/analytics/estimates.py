"""Approximate analytics using sketches and samples, which stay small at any cardinality."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onblock.functions.columns import all_not_null
from onblock.functions.flights import is_late
from onblock.functions.numbers import ratio
from onblock.operators.joins import join_null_safe
from onblock.operators.sketching import aggregate_in_tiers
from onblock.schema import SERVICE_KEY
from onblock.session import get_shuffle_partitions
from onblock.sources.scratch import materialize

PERCENTILES = (50, 90, 99)

# About 200 KB per sketch. At this size, the rank error rarely exceeds 0.04%.
DELAY_SKETCH_SIZE = 8192

# Theta sketches keep the 2**14 smallest hashes: 128 KB, for a standard error of 0.8%. Unlike with
# HyperLogLog, the estimate does not depend on row order or partitioning.
COVERAGE_SKETCH_BITS = 14

# Duplicates of a record are numbered in chunks so the work can be spread across tasks.
_COPIES_PER_RUN = 1_000_000

_SKETCH_KEYS = {"airports": ("airport",), "services": SERVICE_KEY}


def estimate_delay_percentiles(silver: DataFrame) -> DataFrame:
    """Estimate each airline's delay-per-flight percentiles, with the exact minimum and maximum."""
    aggregates = {
        "row_count": (F.count("*"), F.sum),
        "min_delay": (F.min("delay"), F.min),
        "max_delay": (F.max("delay"), F.max),
        "sketch": (
            F.kll_sketch_agg_double("delay", DELAY_SKETCH_SIZE),
            F.kll_merge_agg_double,
        ),
    }
    percentile_columns = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(percent / 100)).alias(
            f"p{percent}_delay"
        )
        for percent in PERCENTILES
    ]
    delays = silver.select("carrier", ratio("arr_delay", "arr_flights").alias("delay"))
    by_airline = aggregate_in_tiers(delays, ["carrier"], aggregates)
    return by_airline.select(
        "carrier", "row_count", "min_delay", *percentile_columns, "max_delay"
    )


def build_coverage_sketches(silver: DataFrame) -> DataFrame:
    """Build one row per year with mergeable Theta sketches of ``airports`` and ``services``."""
    sketches = {
        name: (
            F.theta_sketch_agg(F.xxhash64(*columns), COVERAGE_SKETCH_BITS),
            _union_sketches,
        )
        for name, columns in _SKETCH_KEYS.items()
    }
    valid = silver.filter(all_not_null(*SERVICE_KEY, "year"))
    return aggregate_in_tiers(
        valid, ["year"], {"row_count": (F.count("*"), F.sum), **sketches}
    )


def estimate_coverage_by_year(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative airport and service counts from `build_coverage_sketches`."""
    to_date = Window.orderBy("year")
    return sketches.select(
        "year",
        "row_count",
        F.theta_sketch_estimate("airports").alias("airport_count"),
        F.theta_sketch_estimate("services").alias("service_count"),
        F.theta_sketch_estimate(_union_sketches("airports").over(to_date)).alias(
            "airports_to_date"
        ),
        F.theta_sketch_estimate(_union_sketches("services").over(to_date)).alias(
            "services_to_date"
        ),
    )


def estimate_coverage_between(
    sketches: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Estimate airport and service counts for a range of years from `build_coverage_sketches`."""
    return sketches.filter(F.col("year").between(first_year, last_year)).agg(
        F.theta_sketch_estimate(_union_sketches("airports")).alias("airport_count"),
        F.theta_sketch_estimate(_union_sketches("services")).alias("service_count"),
    )


def find_frequent_late_routes(
    arrivals: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find every route with at least ``min_share`` of late arrivals, and none below half of that.

    A frequent-items sketch avoids shuffling per-route counts. Its error is at most
    3.5 / ``max_items_tracked`` of all late flights, which is kept under a quarter of ``min_share``.
    Filtering at three quarters of ``min_share`` therefore satisfies both guarantees.
    """
    max_items_tracked = F.lit(math.ceil(20 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    route = F.to_json(F.array("origin", "airport"))
    aggregates = {
        "all_late_flights": (F.count("*"), F.sum),
        "sketch": (
            F.call_function("approx_top_k_accumulate", route, max_items_tracked),
            lambda sketch: F.call_function(
                "approx_top_k_combine", F.col(sketch), max_items_tracked
            ),
        ),
    }
    top_routes = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    endpoints = F.from_json("item", "array<string>")
    return (
        arrivals.filter(is_late() & all_not_null("origin", "airport"))
        .select("flight_id", "origin", "airport")
        .distinct()
        # Group by a constant to get no rows, rather than an empty sketch, when no flight is late.
        .withColumn("all", F.lit(True))
        .transform(aggregate_in_tiers, ["all"], aggregates)
        .select(F.inline(top_routes), "all_late_flights")
        .filter(F.col("count") >= 0.75 * min_share * F.col("all_late_flights"))
        .select(
            endpoints[0].alias("origin"),
            endpoints[1].alias("airport"),
            F.col("count").alias("late_flights"),
            "all_late_flights",
        )
    )


def sample_deterministically(
    silver: DataFrame, fraction: float, seed: int
) -> DataFrame:
    """Sample each Silver row with probability ``fraction``.

    Selection hashes the seed, the record's values and its index among exact duplicates. The same
    records therefore give the same sample regardless of row order, file layout or processing
    time, and duplicates are sampled independently.
    """
    value_columns = [name for name in silver.columns if name != "processed_at"]
    # xxhash64 skips nulls, so also hash a null flag for each column.
    record_hash = F.xxhash64(F.lit(seed), *value_columns, *map(F.isnull, value_columns))
    deduplicated = materialize(
        silver.groupBy(*value_columns).agg(
            F.max("processed_at").alias("processed_at"), F.count("*").alias("copies")
        )
    )
    chunk_starts = F.sequence(F.lit(1), "copies", F.lit(_COPIES_PER_RUN))
    chunks = deduplicated.withColumn("first_copy", F.explode(chunk_starts))
    chunk_end = F.least(F.col("first_copy") + _COPIES_PER_RUN - 1, F.col("copies"))
    is_skewed = F.col("copies") > _COPIES_PER_RUN
    return (
        chunks.filter(~is_skewed)
        .unionByName(
            chunks.filter(is_skewed).repartition(
                get_shuffle_partitions(silver.sparkSession)
            )
        )
        .withColumn("copy", F.explode(F.sequence("first_copy", chunk_end)))
        .filter(F.xxhash64(record_hash, "copy") / 2.0**64 + 0.5 < fraction)
        .select(*silver.columns)
    )


def estimate_yearly_delay(silver: DataFrame, sample: DataFrame) -> DataFrame:
    """Estimate yearly mean delay per flight, with standard error and sample and total row counts."""
    delay = ratio("arr_delay", "arr_flights")
    estimates = sample.groupBy("year").agg(
        F.count("*").alias("sample_rows"),
        F.avg(delay).alias("estimated_delay"),
        (F.stddev_samp(delay) / F.sqrt(F.count("*"))).alias("standard_error"),
    )
    row_counts = silver.groupBy("year").agg(F.count("*").alias("row_count"))
    return join_null_safe(row_counts, estimates, ["year"], "left").fillna(
        0, "sample_rows"
    )


def _union_sketches(sketches: str) -> Column:
    return F.theta_union_agg(sketches, COVERAGE_SKETCH_BITS)
