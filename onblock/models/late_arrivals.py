"""Predict late arrivals from the feed data available one hour before scheduled arrival."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onblock.functions.columns import alias_columns, all_not_null, is_true, sum_columns
from onblock.functions.flights import LATE_THRESHOLD_MINUTES, has_outcome, is_late
from onblock.functions.numbers import zero_if_null
from onblock.functions.periods import (
    HOUR,
    MINUTE,
    epoch_hour,
    micros_between,
    utc_midnight,
)
from onblock.models.logistic import fit_and_score
from onblock.operators.joins import as_lookup, join_salted
from onblock.sources.scratch import materialize

PREDICTION_LEAD_HOURS = 1

# Lookback windows for recent late rates at the destination airport and for the airline.
LOOKBACK_HOURS = {"airport": 6, "carrier": 24}

# Late rates are smoothed towards this baseline, with a prior worth this many reports.
BASELINE_LATE_RATE = 0.2
PRIOR_REPORTS = 10

# Inbound delay does not propagate when scheduled arrivals are at least this many minutes apart.
MAX_TURNAROUND_MINUTES = 360

# Cap on inbound delay: beyond this many minutes, the next flight is late regardless.
MAX_SHORTFALL_MINUTES = 120


def predict_lateness(arrivals: DataFrame, learn_before: date) -> DataFrame:
    """Train on landings scheduled before a UTC date and score the rest with ``late_probability``."""
    keys = ["flight_id", "scheduled_at"]
    is_training = F.col("scheduled_at") < utc_midnight(learn_before)
    examples = build_flight_examples(arrivals)
    scored = fit_and_score(examples, keys, "is_late", is_training, "late_probability")
    return scored.drop("scheduled_at")


def build_flight_examples(arrivals: DataFrame) -> DataFrame:
    """Label each landing with ``is_late`` and add features that exclude its own and later reports."""
    schedule_columns = [
        "flight_id",
        "inbound_flight_id",
        "carrier",
        "airport",
        "scheduled_at",
    ]
    report_columns = ["reported_at", "outcome", "arr_delay"]
    flights = materialize(
        arrivals.select(*schedule_columns, *report_columns).distinct()
    )
    landings = flights.filter(
        has_outcome("landed") & all_not_null("arr_delay", "scheduled_at")
    )
    inbound = flights.select(
        F.col("flight_id").alias("inbound_flight_id"),
        F.struct("scheduled_at", "reported_at", "arr_delay").alias("inbound"),
    )
    outcomes = landings.select(
        *schedule_columns,
        is_late().alias("is_late"),
        epoch_hour("scheduled_at").alias("due_hour"),
    )
    examples = join_salted(outcomes, inbound, "inbound_flight_id", "left")
    for group_key in LOOKBACK_HOURS:
        examples = examples.join(
            _recent_excess_late_rates(landings, group_key),
            [group_key, "due_hour"],
            "left",
        )

    hour_angle = 2 * math.pi * F.pmod("due_hour", 24) / 24
    features = {
        **_inbound_features(),
        "clock_sin": F.sin(hour_angle),
        "clock_cos": F.cos(hour_angle),
        **{
            f"{group_key}_strain": zero_if_null(f"{group_key}_strain")
            for group_key in LOOKBACK_HOURS
        },
    }
    return examples.select(
        "flight_id", "scheduled_at", "is_late", *alias_columns(features)
    )


def _inbound_features() -> dict[str, Column]:
    """Return inbound flight features, treating reports after prediction time as missing."""
    arrival_gap_minutes = (
        micros_between("inbound.scheduled_at", "scheduled_at") / MINUTE
    )
    report_lead_micros = micros_between("inbound.reported_at", "scheduled_at")
    is_known = is_true(
        (arrival_gap_minutes > 0) & (report_lead_micros >= PREDICTION_LEAD_HOURS * HOUR)
    )
    turnaround = F.when(is_known, arrival_gap_minutes).otherwise(0)
    inbound_delay = F.greatest(F.when(is_known, F.col("inbound.arr_delay")), F.lit(0))
    propagated_delay = F.when(
        turnaround < MAX_TURNAROUND_MINUTES, inbound_delay
    ).otherwise(0)
    return {
        "inbound_pending": F.isnotnull("inbound_flight_id") & ~is_known,
        "inbound_late": propagated_delay >= LATE_THRESHOLD_MINUTES,
        "inbound_minutes": F.least(propagated_delay / MAX_SHORTFALL_MINUTES, F.lit(1)),
        "turnaround_used": F.least(
            inbound_delay / F.greatest(turnaround, F.lit(1)), F.lit(1)
        ),
        "rested": turnaround >= MAX_TURNAROUND_MINUTES,
    }


def _recent_excess_late_rates(landings: DataFrame, group_key: str) -> DataFrame:
    """Compute the smoothed recent late rate minus the baseline, per group and ``due_hour``.

    A landing counts only after both its scheduled and reported times, so its label never leaks
    into its own features.
    """
    first_usable_hour = (
        epoch_hour(F.greatest("scheduled_at", "reported_at"))
        + PREDICTION_LEAD_HOURS
        + 1
    )
    usable_hours = F.sequence(
        "first_use", F.col("first_use") + LOOKBACK_HOURS[group_key] - 1
    )
    late_count = F.col("late")
    report_count = F.col("reports")
    excess_late_rate = (late_count - BASELINE_LATE_RATE * report_count) / (
        report_count + PRIOR_REPORTS
    )
    return as_lookup(
        landings.groupBy(group_key, first_usable_hour.alias("first_use"))
        .agg(F.count("*").alias("reports"), F.count_if(is_late()).alias("late"))
        .withColumn("due_hour", F.explode(usable_hours))
        .groupBy(group_key, "due_hour")
        .agg(*sum_columns(["reports", "late"]))
        .select(group_key, "due_hour", excess_late_rate.alias(f"{group_key}_strain"))
    )
