"""Airline rankings, peer comparisons and trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onblock.analytics.cells import (
    aggregate_flights,
    weighted_delay_over,
    aggregate_flights_by_month,
    month_range_window,
)
from onblock.functions.columns import all_not_null, explode_rows
from onblock.functions.numbers import percent, ratio, zero_if_null
from onblock.functions.periods import is_valid_month, year_month
from onblock.operators.chains import resolve_roots
from onblock.operators.ranking import rank_few
from onblock.operators.rollup import (
    aggregate_totals,
    kpi_columns,
    aggregate_kpis,
    total_aggregates,
)
from onblock.plans.gold import airline_performance
from onblock.schema import AIRLINE_COLUMNS, SERVICE_KEY


def rank_by_weighted_delay(silver: DataFrame) -> DataFrame:
    """Rank airlines by flight-weighted delay and compare with the published ranking.

    The published average weights a month with ten flights the same as one with ten thousand.
    """
    totals = silver.groupBy(*AIRLINE_COLUMNS).agg(
        *total_aggregates(silver),
        F.sum("arr_del15").alias("late"),
        F.sum("arr_diverted").alias("diverted"),
    )
    metrics = totals.select(
        *AIRLINE_COLUMNS,
        F.col("flights").alias("total_flights"),
        ratio("delay_mins", "flights").alias("weighted_delay"),
        percent("late", "flights").alias("late_pct"),
        percent("cancellations", "flights").alias("cancelled_pct"),
        percent("diverted", "flights").alias("diverted_pct"),
        *kpi_columns("avg_delay_per_flight"),
    )
    return (
        metrics.transform(rank_few, "weighted_rank", "weighted_delay")
        .transform(rank_few, "performance_rank", "avg_delay_per_flight")
        .withColumn("places_gained", F.col("performance_rank") - F.col("weighted_rank"))
    )


def rank_by_year(silver: DataFrame) -> DataFrame:
    """Rank carrier codes within each year, with the rank change from the previous calendar year."""
    keys = ["year", "carrier"]
    carrier_window = Window.partitionBy("carrier").orderBy("year")
    has_previous_year = F.lag("year").over(carrier_window) + 1 == F.col("year")
    previous_rank = F.when(
        has_previous_year, F.lag("performance_rank").over(carrier_window)
    )
    return (
        aggregate_kpis(
            silver.filter(all_not_null(*keys)),
            keys,
            "total_flights",
            "avg_delay_per_flight",
        )
        .transform(
            rank_few, "performance_rank", "avg_delay_per_flight", within=["year"]
        )
        .withColumn("previous_rank", previous_rank)
        .withColumn("places_gained", F.col("previous_rank") - F.col("performance_rank"))
    )


def compute_monthly_trends(silver: DataFrame) -> DataFrame:
    """Compute monthly delay per airline, with prior-month, prior-year and year-to-date values."""

    def delay_months_ago(months: int) -> Column:
        return F.max("delay").over(month_range_window(["carrier"], -months, -months))

    return aggregate_flights_by_month(silver, ["carrier"]).select(
        "carrier",
        "year",
        "month",
        F.col("flights").alias("total_flights"),
        F.col("delay").alias("delay_per_flight"),
        delay_months_ago(1).alias("prev_month_delay"),
        delay_months_ago(12).alias("prev_year_delay"),
        weighted_delay_over(
            Window.partitionBy("carrier", "year").orderBy("month")
        ).alias("ytd_delay"),
    )


def get_top_delay_airports(silver: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each airline's ``top_n`` airports by total delay minutes.

    The airline subtotal is a grouping set sorted ahead of its airports, so one scan yields both.
    Spark applies the rank limit in each task before the shuffle, so a large airline's airports are
    never all collected in one partition.
    """
    carrier_window = Window.partitionBy("carrier")
    delay_mins = F.col("total_delay_mins")
    rank_window = carrier_window.orderBy(
        F.isnotnull("airport"), delay_mins.desc(), "airport"
    )
    return (
        silver.filter(all_not_null(*SERVICE_KEY))
        .groupingSets([SERVICE_KEY, ["carrier"]], *SERVICE_KEY)
        .agg(
            F.sum("arr_flights").alias("total_flights"),
            F.sum("arr_delay").alias("total_delay_mins"),
        )
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n + 1)
        .withColumn(
            "airline_mins", F.min_by(delay_mins, "position").over(carrier_window)
        )
        .filter(F.col("position") > 1)
        .select(
            *SERVICE_KEY,
            (F.col("position") - 1).alias("place"),
            "total_flights",
            delay_mins,
            ratio(delay_mins, "total_flights").alias("delay_per_flight"),
            ratio(delay_mins, "airline_mins").alias("share_of_airline_delay"),
        )
    )


def compare_to_airport_peers(silver: DataFrame) -> DataFrame:
    """Compare each airline's delay with other airlines at the same airports in the same months.

    A ``delay_ratio`` below 1 means less delay than expected for its network. Peer totals are the
    airport totals minus the airline's own, which avoids a self-join.
    """

    def sum_over_peers(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("month_no", "airport")) - F.col(
            column
        )

    peer_delay = F.col("peer_delay")
    return (
        aggregate_flights_by_month(silver, SERVICE_KEY)
        .withColumn(
            "peer_delay", ratio(sum_over_peers("delay_mins"), sum_over_peers("flights"))
        )
        .filter(peer_delay.isNotNull())
        .groupBy("carrier")
        .agg(
            F.count("*").alias("compared_cells"),
            F.count_if(F.col("delay") < peer_delay).alias("better_cells"),
            F.sum("flights").alias("total_flights"),
            F.sum("delay_mins").alias("actual_mins"),
            F.sum(F.col("flights") * peer_delay).alias("expected_mins"),
        )
        .withColumn("delay_ratio", ratio("actual_mins", "expected_mins"))
    )


def decompose_yearly_change(silver: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in overall delay per flight by airline.

    ``rate_effect`` comes from the change in an airline's delay and ``mix_effect`` from the change
    in its share of flights. Summed over a year's airlines, the two equal the total change.
    """

    def flight_share(flights_col: str) -> Column:
        return zero_if_null(flights_col) / F.sum(flights_col).over(
            Window.partitionBy("year")
        )

    share_before = F.col("share_before")
    share_after = F.col("share_after")
    delay_before = F.col("delay_before")
    delay_after = F.col("delay_after")
    return (
        _align_with_previous_year(aggregate_flights(silver, ["year", "carrier"]))
        .select(
            F.col("year").try_cast("int"),
            "carrier",
            flight_share("flights_before").alias("share_before"),
            flight_share("flights_after").alias("share_after"),
            F.coalesce(delay_before, delay_after).alias("delay_before"),
            F.coalesce(delay_after, delay_before).alias("delay_after"),
        )
        .filter(all_not_null("share_before", "share_after"))
        .withColumn(
            "rate_effect",
            (delay_after - delay_before) * (share_before + share_after) / 2,
        )
        .withColumn(
            "mix_effect",
            (share_after - share_before) * (delay_before + delay_after) / 2,
        )
    )


def rank_by_normalized_carrier(silver: DataFrame) -> DataFrame:
    """Compute the Gold airline ranking with each airline's code and name variants merged.

    Codes are trimmed and uppercased. The most recently used name is kept, with ties broken by
    frequency.
    """
    name_variants = (
        silver.filter(F.isnotnull("carrier"))
        .groupBy(F.upper(F.trim("carrier")).alias("carrier"), "carrier_name")
        .agg(
            *total_aggregates(silver),
            F.max(F.when(is_valid_month(), year_month())).alias("last_used"),
        )
    )
    recency_window = Window.partitionBy("carrier").orderBy(
        F.desc_nulls_last("last_used"), F.desc("row_count"), "carrier_name"
    )
    full_window = recency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    current_name = F.first("carrier_name", ignorenulls=True).over(full_window)
    return airline_performance(name_variants.withColumn("carrier_name", current_name))


def rank_after_mergers(silver: DataFrame, carriers: DataFrame) -> DataFrame:
    """Rank current airline groups, including the records of all airlines they acquired.

    A carrier whose merger chain contains a cycle has no final owner and is ranked on its own.
    """
    mergers = carriers.filter(F.isnotnull("merged_into")).select(
        "carrier", "merged_into"
    )
    owners = resolve_roots(mergers, "carrier", "merged_into")
    carrier_totals = aggregate_totals(
        silver.filter(F.isnotnull("carrier")), ["carrier"]
    )
    owner_names = carriers.select(*AIRLINE_COLUMNS).toDF("owner_code", "owner_name")
    return (
        carrier_totals.join(owners, "carrier", "left")
        .groupBy(F.coalesce("merged_into", "carrier").alias("owner_code"))
        .agg(*total_aggregates(carrier_totals), F.count("*").alias("member_count"))
        .join(owner_names, "owner_code", "left")
        .select(
            *owner_names.columns,
            "member_count",
            *kpi_columns("total_flights", "avg_delay_per_flight"),
        )
        .transform(rank_few, "performance_rank", "avg_delay_per_flight")
    )


def _align_with_previous_year(yearly: DataFrame) -> DataFrame:
    """Pair each year's flights and delay (``after``) with the previous year's (``before``).

    Each row is emitted twice: as "after" for its own year and as "before" for the next. Metrics
    are null for a year with no data.
    """
    year = F.col("year").cast("bigint")
    year_by_role = {"before": year + 1, "after": year}
    role_rows = explode_rows(
        {"year": target_year, "role": F.lit(role)}
        for role, target_year in year_by_role.items()
    )
    pivot_exprs = [
        F.max(F.when(F.col("role") == role, F.col(metric))).alias(f"{metric}_{role}")
        for metric in ("flights", "delay")
        for role in year_by_role
    ]
    exploded = yearly.select(role_rows, "carrier", "flights", "delay")
    return exploded.groupBy("year", "carrier").agg(*pivot_exprs)
