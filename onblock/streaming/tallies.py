"""Running totals per key, updated by a stream at a cost proportional to the batch size.

Writes are append-only: a batch adds a complete new row for each key that it changes. That row
supersedes the key's earlier versions, which readers skip and compaction drops.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from onblock.functions.columns import sum_columns
from onblock.operators.latest import max_row_per_key
from onblock.operators.merges import find_existing_matches
from onblock.sources.versioned import VersionedTable
from onblock.streaming.sinks import BatchMarker, compact_if_needed


@dataclass(frozen=True)
class RunningTotals:
    """Totals of the ``sums`` columns, grouped by ``keys``.

    The keys must include the partition column, and the first sum must increase monotonically.
    """

    table: VersionedTable
    keys: Sequence[str]
    sums: Sequence[str]

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._current(self.table.read())

    def plus(self, increments_df: DataFrame) -> DataFrame:
        """Return the stored totals plus the increments for each key in ``increments_df``."""
        existing_df = self._current(
            find_existing_matches(self.table, increments_df, self.keys)
        )
        columns = [*self.keys, *self.sums]
        combined_df = existing_df.select(*columns).union(increments_df.select(*columns))
        return combined_df.groupBy(*self.keys).agg(*sum_columns(self.sums))

    def upsert(self, updates_df: DataFrame, marker: BatchMarker) -> None:
        """Write the rows from `plus`, which the caller must extend to the table's full schema."""
        self.table.append(updates_df, marker)
        compact_if_needed(self.table, self._current)

    def _current(self, versions_df: DataFrame) -> DataFrame:
        return max_row_per_key(versions_df, self.keys, self.sums[:1])
