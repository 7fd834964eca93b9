"""Versioned Gold releases with atomic publishing, as-of reads and incremental refresh."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onblock.operators.joins import broadcast_if_small
from onblock.operators.rollup import aggregate_totals
from onblock.operators.stacking import with_labels
from onblock.plans import gold
from onblock.plans.audit import METRIC_KEY, build_gold_manifest, unpivot_gold_metrics
from onblock.plans.silver import to_silver
from onblock.schema import AIRPORT_COLUMNS
from onblock.session import run_concurrently
from onblock.sources.releases import Release, ReleaseStore


def publish_gold(
    store: ReleaseStore, silver: DataFrame, published_at: datetime | None = None
) -> Release:
    """Publish the four Gold tables atomically. On failure, readers see the previous release."""
    return store.publish(gold.derive_gold_tables(silver), published_at)


def build_release_manifest(release: Release) -> DataFrame:
    """Return the row count and total delay minutes of each Gold table, as read from the release."""
    return build_gold_manifest(release.read_all()).select(
        "table_name",
        F.lit(release.number).alias("release_no"),
        "row_count",
        "total_delay_mins",
    )


def diff_releases(old_release: Release, new_release: Release) -> DataFrame:
    """Return the Gold metrics that differ between two releases, with null for a missing value."""
    before = with_labels(
        unpivot_gold_metrics(old_release.read_all()), side="value_before"
    )
    after = with_labels(
        unpivot_gold_metrics(new_release.read_all()), side="value_after"
    )
    return (
        before.unionByName(after)
        .groupBy(*METRIC_KEY)
        .pivot("side", ["value_before", "value_after"])
        .agg(F.max("metric_value"))
        .filter(~F.equal_null("value_before", "value_after"))
    )


def get_release_as_of(store: ReleaseStore, as_of_date: date) -> Release | None:
    """Return the latest release published on or before a UTC date, if any."""
    return store.as_of(datetime.combine(as_of_date, time.max, UTC))


def refresh_airport_rankings(
    store: ReleaseStore,
    new_loads: DataFrame,
    min_flights: float = gold.MAJOR_AIRPORT_MIN_FLIGHTS,
) -> Release:
    """Merge complete Bronze loads into the airport rankings without rereading earlier loads.

    A release contains ``airport_rankings``, the underlying ``airport_totals`` (including small
    airports, which may qualify later) and ``applied_loads``. All three are published atomically,
    so each load is counted exactly once, even if it is redelivered or arrives out of order.
    """
    draft = store.draft()
    previous = draft.previous
    if previous:
        applied_loads = broadcast_if_small(previous.read("applied_loads"))
        new_loads = new_loads.join(applied_loads, "ingested_at", "anti")
    loads = new_loads.select("ingested_at").distinct()
    totals = aggregate_totals(to_silver(new_loads), AIRPORT_COLUMNS)
    if previous:
        loads = loads.unionByName(previous.read("applied_loads"))
        totals = aggregate_totals(
            totals.unionByName(previous.read("airport_totals")), AIRPORT_COLUMNS
        )

    def write_rankings() -> DataFrame:
        major_airports = gold.major_airport_kpis(
            draft.write("airport_totals", totals), min_flights
        )
        return draft.write("airport_rankings", gold.rank_airports(major_airports))

    run_concurrently(
        store.spark, [write_rankings, lambda: draft.write("applied_loads", loads)]
    )
    return draft.publish()
