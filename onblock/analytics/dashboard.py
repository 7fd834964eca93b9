"""Dashboard metrics: headline findings and drill-down subtotals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onblock.functions.columns import all_not_null, explode_rows, sum_columns
from onblock.functions.labels import all_matching_labels
from onblock.operators.rollup import (
    aggregate_totals,
    kpi_columns,
    aggregate_kpis,
    total_aggregates,
    with_yoy_changes,
)
from onblock.operators.stacking import union_by_name
from onblock.plans.gold import (
    MAJOR_AIRPORT_MIN_FLIGHTS,
    aggregate_by_airline_and_airport,
    major_airport_kpis,
)
from onblock.schema import AIRLINE_COLUMNS, AIRPORT_COLUMNS, CAUSE_MINUTES

DIMENSIONS = ("carrier", "airport", "year")

# Sign multipliers that let min() select either the lowest or the highest metric value.
LOWEST, HIGHEST = 1, -1


def build_kpi_cube(silver: DataFrame) -> DataFrame:
    """Build a cube of the six KPIs over airline, airport and year, labelled by ``grouped_by``.

    Records are pre-aggregated to the finest grain, so the cube's eightfold row expansion applies
    to those totals rather than to the input records.
    """
    base_totals = aggregate_totals(silver, DIMENSIONS)
    grouping_label = all_matching_labels(
        {name: F.grouping(name) == 0 for name in DIMENSIONS}
    )
    grouped_by = F.when(grouping_label == "", "all").otherwise(grouping_label)
    return (
        base_totals.cube(*DIMENSIONS)
        .agg(*total_aggregates(base_totals), grouped_by.alias("grouped_by"))
        .select("grouped_by", *DIMENSIONS, "row_count", *kpi_columns())
    )


def compute_headlines(
    silver: DataFrame, min_flights: float = MAJOR_AIRPORT_MIN_FLIGHTS
) -> DataFrame:
    """Find the best and worst airline and airport, the top delay cause and notable years.

    Groups with a null code, name or year are excluded. Ties are broken by subject name, ascending.
    """
    airline_years, airport_totals = aggregate_by_airline_and_airport(
        silver, [*total_aggregates(silver), *sum_columns(CAUSE_MINUTES)]
    )
    airlines = aggregate_kpis(
        airline_years.filter(all_not_null(*AIRLINE_COLUMNS)), AIRLINE_COLUMNS
    )
    airports = major_airport_kpis(
        airport_totals.filter(all_not_null(*AIRPORT_COLUMNS)), min_flights
    )
    years = with_yoy_changes(
        aggregate_kpis(airline_years.filter(F.isnotnull("year")), ["year"])
    )
    causes = airline_years.agg(*sum_columns(CAUSE_MINUTES)).unpivot(
        [], None, "cause", "minutes"
    )

    delay_col = "avg_delay_per_flight"
    change_col = "yoy_delay_change_pct"
    candidates = [
        _build_headline_candidates(
            airlines,
            "carrier_name",
            delay_col,
            best_airline=LOWEST,
            worst_airline=HIGHEST,
        ),
        _build_headline_candidates(
            airports,
            "airport_name",
            delay_col,
            best_airport=LOWEST,
            worst_airport=HIGHEST,
        ),
        _build_headline_candidates(years, "year", delay_col, worst_year=HIGHEST),
        _build_headline_candidates(
            years, "year", change_col, biggest_improvement=LOWEST, biggest_surge=HIGHEST
        ),
        _build_headline_candidates(causes, "cause", "minutes", top_cause=HIGHEST),
    ]
    return (
        union_by_name(candidates)
        .groupBy("finding")
        .agg(F.min(F.struct("standing", "subject", "figure")).alias("winner"))
        .select("finding", "winner.subject", "winner.figure")
    )


def _build_headline_candidates(
    df: DataFrame, subject_col: str, metric_col: str, **finding_signs: int
) -> DataFrame:
    """Build one candidate row per group and finding, skipping null metrics.

    ``finding_signs`` maps each finding to its sort direction, `LOWEST` or `HIGHEST`.
    """
    candidate_rows = explode_rows(
        {"finding": F.lit(finding), "standing": sign * F.col(metric_col)}
        for finding, sign in finding_signs.items()
    )
    return df.filter(F.isnotnull(metric_col)).select(
        candidate_rows,
        F.col(subject_col).cast("string").alias("subject"),
        F.col(metric_col).alias("figure"),
    )
