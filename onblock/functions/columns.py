"""Helpers for aliasing and combining columns."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Build a generator for ``select`` that explodes each input row into one row per mapping."""
    return F.inline(F.array(*(F.struct(*alias_columns(row)) for row in rows)))


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def row_sum(columns: Iterable[ColumnOrName]) -> Column:
    """Sum the columns row-wise, from left to right."""
    return reduce(operator.add, map(as_column, columns))


def any_of(conditions: Iterable[Column]) -> Column:
    """True where at least one of the conditions holds."""
    return reduce(operator.or_, conditions)


def all_not_null(*names: str) -> Column:
    """True where none of the columns is null."""
    return reduce(operator.and_, map(F.isnotnull, names))


def is_true(condition: Column) -> Column:
    """Treat a null condition as false, so that its negation matches all other rows."""
    return condition.eqNullSafe(True)
