"""Find near-duplicate 64-bit fingerprints by Hamming distance, using pivot-based filtering.

The pivot table holds each fingerprint's Hamming distances to fixed reference fingerprints. By the
triangle inequality, the largest element-wise difference between two rows is a lower bound on the
distance between their fingerprints. Pairs are pruned by this bound before exact verification.

A table of all fingerprints would not fit in one task, so they are first partitioned into cells. If
the bits are split into ``max_distance + 1`` groups, two close fingerprints match on at least one
group and share its cell. Oversized cells are split on their remaining bits. Neither step loses pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onblock.operators.joins import LookupTable, join_skew_aware
from onblock.sources.scratch import ScratchSpace

NUM_PIVOTS = 32
CELL_SIZE = 1024


def link_close_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: ScratchSpace,
    num_pivots: int = NUM_PIVOTS,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return edges (``node``, ``lower``) with the same connected components as all close pairs.

    ``fingerprints`` is a materialized table of distinct ``fingerprint`` values. Each cell produces
    fewer edges than it has members. The result depends on tables in ``scratch``.
    """
    if cell_size < 2**max_distance:
        raise ValueError(
            f"cells of {cell_size} cannot hold all variants of {max_distance} bits"
        )
    references = np.random.default_rng(0).integers(0, 1 << 64, num_pivots, np.uint64)
    find_links = partial(
        _find_links_in_cells, references=references, max_distance=max_distance
    )
    return (
        _partition_into_cells(fingerprints, max_distance + 1, cell_size, scratch)
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_links, "node long, lower long")
    )


def _partition_into_cells(
    fingerprints: DataFrame, num_groups: int, cell_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Partition fingerprints into cells whose members match on the bits selected by a ``mask``."""
    zero = F.lit(0).cast("long")
    pending, masks, completed = (
        fingerprints.withColumns({"cell": zero, "mask": zero}),
        [0],
        [],
    )
    while True:
        extended_masks = F.create_map(
            *(c for m in masks for c in (F.lit(m), _extend_mask(m, num_groups)))
        )
        masked_bits = F.col("fingerprint").bitwiseAND(F.col("mask"))
        members = pending.select(
            "fingerprint",
            "cell",
            F.explode(extended_masks[F.col("mask")]).alias("mask"),
        ).withColumn("cell", F.xxhash64("cell", "mask", masked_bits))
        cell_counts = members.groupBy("cell").count()
        oversized_cells = LookupTable.of(
            cell_counts.filter(F.col("count") > cell_size).select("cell"), scratch
        )
        if not oversized_cells.count:
            return reduce(lambda acc, df: acc.unionByName(df), completed, members).drop(
                "mask"
            )
        completed.append(join_skew_aware(members, oversized_cells, "cell", "left_anti"))
        # The number of masks depends on the split depth, not on the data size.
        pending, metrics = scratch.store_and_measure(
            join_skew_aware(members, oversized_cells, "cell", "left_semi"),
            masks=F.collect_set("mask"),
        )
        masks = metrics["masks"]


def _extend_mask(mask: int, num_groups: int) -> Column:
    """Split the unset bits of ``mask`` evenly into groups and return one extended, signed mask per group."""
    unset_bits = [
        -(1 << 63) if bit == 63 else 1 << bit
        for bit in range(64)
        if not mask >> bit & 1
    ]
    return F.array(
        *(
            F.lit(mask + sum(unset_bits[i::num_groups])).cast("long")
            for i in range(num_groups)
        )
    )


def _find_links_in_cells(
    batches: Iterator[pa.RecordBatch], references: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_cell(batches):
        cells = batch["cell"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        pairs = _find_close_pairs(
            cells, fingerprints.view(np.uint64), references, max_distance
        )
        yield _build_spanning_links(fingerprints[pairs])


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by cell so that no cell crosses a batch boundary."""
    carryover = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*carryover, batch])
        cells = combined["cell"].to_numpy()
        last_cell_start = np.searchsorted(cells, cells[-1])
        yield combined.slice(0, last_cell_start)
        carryover = [combined.slice(last_cell_start)]
    yield from carryover


def _find_close_pairs(
    cells: np.ndarray,
    fingerprints: np.ndarray,
    references: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return a (2, n) array of row index pairs that share a cell and are within ``max_distance``.

    Each cell is sorted by distance to the first pivot and scanned until the gap exceeds the threshold.
    """
    pivot_table = np.bitwise_count(fingerprints[:, None] ^ references).astype(np.int8)
    order = np.lexsort((pivot_table[:, 0], cells))
    cells = cells[order]
    fingerprints = fingerprints[order]
    pivot_table = pivot_table[order]
    pairs = [np.empty((2, 0), int)]
    rows = np.arange(len(cells))
    for lag in count(1):
        rows = rows[rows + lag < len(cells)]
        is_in_range = pivot_table[rows + lag, 0] - pivot_table[rows, 0] <= max_distance
        rows = rows[is_in_range & (cells[rows + lag] == cells[rows])]
        if not len(rows):
            break
        candidates = rows[
            np.abs(pivot_table[rows + lag] - pivot_table[rows]).max(axis=1)
            <= max_distance
        ]
        distances = np.bitwise_count(
            fingerprints[candidates + lag] ^ fingerprints[candidates]
        )
        matches = candidates[distances <= max_distance]
        pairs.append(np.stack([matches, matches + lag]))
    return order[np.hstack(pairs)]


def _build_spanning_links(pairs: np.ndarray) -> pa.RecordBatch:
    """Reduce node pairs to one edge from each non-root node to the smallest node in its component."""
    nodes, (src, dst) = np.unique(pairs, return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[is_non_root], "lower": nodes[roots][is_non_root]}
    )
