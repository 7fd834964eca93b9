"""On-time performance KPIs for a single monthly record."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from onblock.functions.columns import ColumnOrName
from onblock.functions.labels import bucketize, dominant_label
from onblock.functions.numbers import ratio, round_to_hundredths, zero_if_null

# Lower bound of each severity band, in delay minutes per flight; anything less is "Low".
SEVERITY_THRESHOLDS = {"Severe": 30, "High": 20, "Medium": 10}
HIGH_DELAY_THRESHOLD = SEVERITY_THRESHOLDS["High"]

# Maps each cause's display label to its minutes column, in tie-break order.
CAUSE_LABELS = {
    "Late Aircraft": "late_aircraft_delay",
    "Carrier": "carrier_delay",
    "NAS": "nas_delay",
    "Weather": "weather_delay",
    "Security": "security_delay",
}


def has_flights() -> Column:
    """True for a record with arrivals. Excludes NaN, which Spark orders above all numbers."""
    return (F.col("arr_flights") > 0) & ~F.isnan("arr_flights")


def on_time_pct() -> Column:
    """Return the percentage of arrivals that were not late."""
    on_time = F.col("arr_flights") - F.col("arr_del15")
    return round_to_hundredths(_ratio_or_zero(on_time, "arr_flights") * 100)


def cancellation_rate() -> Column:
    """Return the percentage of flights that were cancelled."""
    return round_to_hundredths(_ratio_or_zero("arr_cancelled", "arr_flights") * 100)


def delay_per_flight() -> Column:
    """Return the average delay minutes across all flights, including on-time ones."""
    return round_to_hundredths(_ratio_or_zero("arr_delay", "arr_flights"))


def cause_share(cause: str) -> Column:
    """Return a cause's percentage of the record's delay minutes; 0 in a month without delay."""
    return round_to_hundredths(_ratio_or_zero(f"{cause}_delay", "arr_delay") * 100)


def severity(delay: ColumnOrName) -> Column:
    """Bucket a delay per flight into its severity band."""
    return bucketize(delay, SEVERITY_THRESHOLDS, below="Low")


def dominant_cause() -> Column:
    """Return the label of the cause with the most delay minutes."""
    return dominant_label(CAUSE_LABELS)


def _ratio_or_zero(numerator: ColumnOrName, denominator: str) -> Column:
    return zero_if_null(ratio(numerator, denominator))
