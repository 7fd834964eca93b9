"""Gold layer: the four published KPI tables.

Each table function accepts Silver records or totals pre-aggregated at a finer grain (see
`onblock.operators.rollup`). Codes and names are not normalized, so a renamed airline or airport
appears once per name.
"""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onblock.functions.columns import alias_columns, row_sum
from onblock.functions.numbers import mean_of_hundredths
from onblock.operators.ranking import dense_rank_distributed, rank_few
from onblock.operators.rollup import (
    KPI_TOTALS,
    KPIS,
    SHARE_TOTALS,
    aggregate_totals,
    kpi_columns,
    aggregate_kpis,
    total_aggregates,
    with_yoy_changes,
)
from onblock.plans.silver import read_silver
from onblock.schema import (
    AIRLINE_COLUMNS,
    AIRPORT_COLUMNS,
    DOUBLE,
    INT,
    SHARED_CAUSES,
    STRING,
    build_schema,
)
from onblock.session import run_concurrently
from onblock.sources.parquet import read_table, write_table
from onblock.sources.scratch import materialize

log = logging.getLogger(__name__)

# Minimum flights across the whole archive for an airport to count as major and be ranked.
MAJOR_AIRPORT_MIN_FLIGHTS = 50_000

_KPI_FIELDS = dict.fromkeys(KPIS, DOUBLE)
SCHEMAS = {
    "airline_performance": build_schema(
        carrier=STRING, carrier_name=STRING, **_KPI_FIELDS, performance_rank=INT
    ),
    "delay_causes": build_schema(
        carrier_name=STRING,
        total_delay_mins=DOUBLE,
        **{f"avg_pct_{cause}": DOUBLE for cause in SHARED_CAUSES},
        avg_pct_security=DOUBLE,
    ),
    "airport_rankings": build_schema(
        airport=STRING, airport_name=STRING, **_KPI_FIELDS, delay_rank=INT
    ),
    "yearly_trends": build_schema(
        year=INT,
        total_flights=DOUBLE,
        total_cancellations=DOUBLE,
        total_delay_mins=DOUBLE,
        avg_delay_per_flight=DOUBLE,
        avg_on_time_pct=DOUBLE,
        avg_cancellation_rate=DOUBLE,
        yoy_delay_change_pct=DOUBLE,
        yoy_on_time_change=DOUBLE,
    ),
}


def airline_performance(rows: DataFrame) -> DataFrame:
    """Rank airlines by average delay per flight, lowest first."""
    ranked = rank_few(
        aggregate_kpis(rows, AIRLINE_COLUMNS),
        "performance_rank",
        "avg_delay_per_flight",
    )
    return ranked.orderBy("performance_rank", *AIRLINE_COLUMNS)


def delay_causes(rows: DataFrame) -> DataFrame:
    """Compute average delay cause shares per airline name, sorted by delay minutes descending.

    The security share is 100 minus the other four shares, so months without any delay count
    towards it. See `onblock.analytics.causes.compute_cause_shares` for shares by reported minutes.
    """
    totals = {
        **dict(zip(SHARED_CAUSES, SHARE_TOTALS)),
        "security": F.col("row_count") * 100 * 100 - row_sum(SHARE_TOTALS),
    }
    shares = {
        f"avg_pct_{cause}": mean_of_hundredths(total, "row_count")
        for cause, total in totals.items()
    }
    return (
        aggregate_totals(
            rows, ["carrier_name"], ["row_count", "delay_mins", *SHARE_TOTALS]
        )
        .select(
            "carrier_name", *kpi_columns("total_delay_mins"), *alias_columns(shares)
        )
        .orderBy(F.desc("total_delay_mins"), "carrier_name")
    )


def airport_rankings(
    rows: DataFrame, min_flights: float = MAJOR_AIRPORT_MIN_FLIGHTS
) -> DataFrame:
    """Rank major airports by average delay per flight, highest first."""
    return rank_airports(
        materialize(
            major_airport_kpis(aggregate_totals(rows, AIRPORT_COLUMNS), min_flights)
        )
    )


def major_airport_kpis(
    totals: DataFrame, min_flights: float = MAJOR_AIRPORT_MIN_FLIGHTS
) -> DataFrame:
    """Compute KPIs for airports with at least ``min_flights``, given one totals row per airport."""
    return totals.filter(F.col("flights") >= min_flights).select(
        *AIRPORT_COLUMNS, *kpi_columns()
    )


def rank_airports(airport_kpis: DataFrame) -> DataFrame:
    """Rank and sort the output of `major_airport_kpis`, which should come from a stored table."""
    ranked = dense_rank_distributed(airport_kpis, "delay_rank", "avg_delay_per_flight")
    return ranked.orderBy("delay_rank", *AIRPORT_COLUMNS)


def yearly_trends(rows: DataFrame) -> DataFrame:
    """Compute yearly KPIs and their change from the previous row. A null year sorts first."""
    trends = with_yoy_changes(aggregate_kpis(rows, ["year"]))
    return trends.select(*SCHEMAS["yearly_trends"].names).orderBy("year")


def aggregate_by_airline_and_airport(
    silver: DataFrame, aggregates: Iterable[Column]
) -> tuple[DataFrame, DataFrame]:
    """Materialize aggregates by airline and year, and by airport, in a single scan of Silver."""
    airline_year = [*AIRLINE_COLUMNS, "year"]
    totals = materialize(
        silver.groupingSets(
            [airline_year, AIRPORT_COLUMNS], *airline_year, *AIRPORT_COLUMNS
        ).agg(*aggregates, (F.grouping("airport") == 0).alias("per_airport"))
    )
    return totals.filter(~F.col("per_airport")), totals.filter(F.col("per_airport"))


def derive_gold_tables(
    silver: DataFrame, min_flights: float = MAJOR_AIRPORT_MIN_FLIGHTS
) -> dict[str, DataFrame]:
    """Derive all four Gold tables, keyed by name.

    Silver is scanned once, eagerly; the returned DataFrames read the materialized totals.
    """
    aggregates = total_aggregates(silver, [*KPI_TOTALS, *SHARE_TOTALS])
    return derive_gold_from_totals(
        *aggregate_by_airline_and_airport(silver, aggregates), min_flights
    )


def derive_gold_from_totals(
    airlines: DataFrame,
    airports: DataFrame,
    min_flights: float = MAJOR_AIRPORT_MIN_FLIGHTS,
) -> dict[str, DataFrame]:
    """Derive all four Gold tables from materialized totals.

    ``airlines`` may have multiple rows per airline and year; ``airports`` needs one per airport.
    """
    return {
        "airline_performance": airline_performance(airlines),
        "delay_causes": delay_causes(airlines),
        "airport_rankings": rank_airports(major_airport_kpis(airports, min_flights)),
        "yearly_trends": yearly_trends(airlines),
    }


def filter_years(silver: DataFrame, years: Iterable[int]) -> DataFrame:
    """Filter to the given years. On stored Silver, the other year partitions are pruned."""
    return silver.filter(F.col("year").isin(list(years)))


def write_gold(table: DataFrame, root: str, name: str) -> int:
    """Overwrite one Gold table under ``root`` and return its row count."""
    row_count = write_table(table, f"{root}/{name}")
    log.info("gold: %d rows written to %s/%s", row_count, root, name)
    return row_count


def build_gold(
    spark: SparkSession,
    silver_folder: str,
    root: str,
    min_flights: float = MAJOR_AIRPORT_MIN_FLIGHTS,
) -> dict[str, int]:
    """Rebuild the four Gold tables under ``root`` from Silver and return their row counts."""
    tables = derive_gold_tables(read_silver(spark, silver_folder), min_flights)
    write_tasks = [
        partial(write_gold, table, root, name) for name, table in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks)))


def read_gold(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Gold table by name."""
    return read_table(spark, f"{root}/{name}", SCHEMAS[name])


def read_all_gold(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read all four Gold tables, keyed by name."""
    return {name: read_gold(spark, root, name) for name in SCHEMAS}
