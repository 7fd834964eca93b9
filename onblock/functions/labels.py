"""Column expressions that map numeric values and conditions to labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from onblock.functions.columns import ColumnOrName, as_column


def first_matching_label(conditions: Mapping[str, Column], otherwise: str) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none matches."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions, or an empty string if none match."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )


def bucketize(
    value: ColumnOrName, lower_bounds: Mapping[str, float], below: str
) -> Column:
    """Return the label of the highest inclusive lower bound that ``value`` meets, else ``below``."""
    value = as_column(value)
    labels_desc = sorted(lower_bounds, key=lower_bounds.__getitem__, reverse=True)
    return first_matching_label(
        {label: value >= lower_bounds[label] for label in labels_desc}, below
    )


def dominant_label(amounts: Mapping[str, ColumnOrName]) -> Column:
    """Return the label of the largest amount; ties go to the label listed first."""
    max_amount = F.greatest(*amounts.values())
    *labels, last_label = amounts
    return first_matching_label(
        {label: as_column(amounts[label]) == max_amount for label in labels}, last_label
    )
