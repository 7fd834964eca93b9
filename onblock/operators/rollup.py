"""KPI roll-ups of Silver records.

The published averages are unweighted means of the records' rounded metrics. They are kept as
additive *totals* until the final step, so full rebuilds, roll-ups of finer-grained groups,
incremental refreshes and streaming all share one definition and produce identical results.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onblock.functions.columns import sum_columns
from onblock.functions.numbers import to_hundredths, mean_of_hundredths, percent
from onblock.schema import SHARED_CAUSES

# Silver source column for each total. Measures are summed as is, rates in hundredths.
_MEASURE_TOTALS = {
    "flights": "arr_flights",
    "delay_mins": "arr_delay",
    "cancellations": "arr_cancelled",
}
_RATE_TOTALS = {
    "delay_hundredths": "avg_delay_per_flight",
    "on_time_hundredths": "on_time_pct",
    "cancellation_hundredths": "cancellation_rate",
    **{f"{cause}_hundredths": f"pct_{cause}_delay" for cause in SHARED_CAUSES},
}

# The six published KPIs and the total each is derived from.
KPIS = {
    "total_flights": "flights",
    "total_delay_mins": "delay_mins",
    "total_cancellations": "cancellations",
    "avg_delay_per_flight": "delay_hundredths",
    "avg_on_time_pct": "on_time_hundredths",
    "avg_cancellation_rate": "cancellation_hundredths",
}

KPI_TOTALS = ("row_count", *KPIS.values())
SHARE_TOTALS = tuple(f"{cause}_hundredths" for cause in SHARED_CAUSES)


def total_aggregates(
    df: DataFrame, total_cols: Iterable[str] = KPI_TOTALS
) -> list[Column]:
    """Return the aggregate expressions for ``total_cols`` over Silver records or pre-aggregated totals."""
    if "row_count" in df.columns:
        return sum_columns(total_cols)
    return [_sum_records(total_col).alias(total_col) for total_col in total_cols]


def aggregate_totals(
    df: DataFrame, keys: Sequence[str], total_cols: Iterable[str] = KPI_TOTALS
) -> DataFrame:
    """Aggregate totals by ``keys``. Partial aggregation prevents hot keys from causing skew."""
    return df.groupBy(*keys).agg(*total_aggregates(df, total_cols))


def kpi_column(name: str) -> Column:
    """Return the expression that derives one of the `KPIS` from aggregated totals."""
    total_col = KPIS[name]
    return (
        F.round(total_col)
        if total_col in _MEASURE_TOTALS
        else mean_of_hundredths(total_col, "row_count")
    )


def kpi_columns(*names: str) -> list[Column]:
    """Return aliased expressions that derive the named `KPIS` (all six by default) from totals."""
    return [kpi_column(name).alias(name) for name in names or KPIS]


def aggregate_kpis(df: DataFrame, keys: Sequence[str], *names: str) -> DataFrame:
    """Compute the named `KPIS` (all six by default) per ``keys`` from Silver records or finer-grained totals."""
    return aggregate_totals(df, keys).select(*keys, *kpi_columns(*names))


def with_yoy_changes(yearly_kpis: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compare each year's published averages with those of the most recent prior year in the data.

    Adds ``previous_year``, the percent change in delay and the on-time change in percentage points.
    ``yearly_kpis`` has one row per ``within`` and year, so window partitions stay small.
    """
    year_window = Window.partitionBy(*within).orderBy("year")
    delay = F.col("avg_delay_per_flight")
    on_time = F.col("avg_on_time_pct")
    previous_delay = F.lag(delay).over(year_window)
    return yearly_kpis.withColumns(
        {
            "previous_year": F.lag("year").over(year_window),
            "yoy_delay_change_pct": F.round(
                percent(delay - previous_delay, previous_delay), 2
            ),
            "yoy_on_time_change": F.round(
                on_time - F.lag(on_time).over(year_window), 2
            ),
        }
    )


def _sum_records(total_col: str) -> Column:
    if total_col == "row_count":
        return F.count("*")
    if total_col in _MEASURE_TOTALS:
        return F.sum(_MEASURE_TOTALS[total_col])
    return F.sum(to_hundredths(_RATE_TOTALS[total_col]))
