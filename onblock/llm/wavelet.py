"""A wavelet matrix that stores ids as bit-planes and supports access, count and select queries.

Each plane holds one bit of every id, most significant first. Between planes the ids are stably
partitioned, zeros first, so mapping a position through the matrix takes one rank query per plane.
"""

from collections.abc import Iterator
from functools import cached_property
from typing import Self

import numpy as np

from onblock.llm.batches import lengths_to_offsets

_CHUNK_BITS = 1 << 15
_BLOCK_BITS = 512
_WORD_STARTS = np.arange(0, _BLOCK_BITS, 64)


class BitPlane:
    """A packed little-endian bit vector with a lazily built rank index over 512-bit blocks."""

    def __init__(self, packed: bytes, length: int):
        self.packed, self.length = packed, length

    @cached_property
    def zeros(self) -> int:
        """The number of zero bits."""
        return self.length - int(self._ones_before_block[-1])

    def unpack(self) -> np.ndarray:
        """Return all bits as a boolean array."""
        packed_bytes = np.frombuffer(self.packed, np.uint8)
        return np.unpackbits(packed_bytes, count=self.length, bitorder="little").view(
            bool
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return np.frombuffer(self.packed, np.uint8)[positions // 8] >> positions % 8 & 1

    def rank(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block_indices, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        excess_bits = 64 - np.clip(bit_offsets[:, None] - _WORD_STARTS, 0, 64)
        word_popcounts = np.bitwise_count(
            self._blocks[block_indices] << excess_bits.astype(np.uint64)
        )
        ones = self._ones_before_block[block_indices] + word_popcounts.sum(
            axis=1, dtype=np.int64
        )
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th ``bit`` for each zero-based k in ``ranks``."""
        ones = self._ones_before_block[:-1]
        block_ranks = ones if bit else np.arange(len(ones)) * _BLOCK_BITS - ones
        positions = (np.searchsorted(block_ranks, ranks, "right") - 1) * _BLOCK_BITS
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def follow(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions to the next plane, within the partition of ids that have ``bit`` here."""
        return bit * self.zeros + self.rank(bit, positions)

    @cached_property
    def _blocks(self) -> np.ndarray:
        block_count = self.length // _BLOCK_BITS + 1
        padded = self.packed.ljust(block_count * _BLOCK_BITS // 8, b"\0")
        return np.frombuffer(padded, "<u8").reshape(block_count, -1)

    @cached_property
    def _ones_before_block(self) -> np.ndarray:
        return lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )


class WaveletMatrix:
    """A sequence of ``length`` non-negative ids, stored at the bit width of the largest id."""

    def __init__(self, planes: list[bytes], length: int):
        self.planes = [BitPlane(plane, length) for plane in planes]
        self.length = length

    @classmethod
    def of(cls, ids: np.ndarray) -> Self:
        """Build a wavelet matrix from a sequence of ids."""
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        for shift in reversed(range(max_id.bit_length())):
            bits = (ids & (1 << shift)) != 0
            planes.append(np.packbits(bits, bitorder="little").tobytes())
            partitioned = np.empty_like(ids)
            for chunk, indices, target_slice in _iter_stable_partitions(bits):
                partitioned[target_slice] = ids[chunk].take(indices)
            ids = partitioned
        return cls(planes, len(ids))

    def decode(self) -> np.ndarray:
        """Reconstruct the full sequence by inverting each plane's stable partition."""
        ids = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            partitioned, ids = ids, np.empty_like(ids)
            partitioned[plane.zeros :] |= 1 << shift
            for chunk, indices, source_slice in _iter_stable_partitions(plane.unpack()):
                ids[chunk][indices] = partitioned[source_slice]
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            ids = 2 * ids + bits
            positions = plane.follow(bits, positions)
        return ids

    def count(self, token_id: int, bounds: np.ndarray) -> np.ndarray:
        """Count the occurrences of an id between each adjacent pair of ascending ``bounds``."""
        return np.diff(self._descend(token_id, bounds))

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of an id in ascending order."""
        positions = np.arange(*self._descend(token_id, np.array([0, self.length])))
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token_id >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _descend(self, token_id: int, positions: np.ndarray) -> np.ndarray:
        """Map positions through every plane using the bits of ``token_id``.

        After the last plane, all occurrences of the id are contiguous.
        """
        if not 0 <= token_id < 1 << len(self.planes):
            return np.zeros_like(positions)
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            positions = plane.follow(token_id >> shift & 1, positions)
        return positions


def _iter_stable_partitions(
    bits: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield (chunk, indices in the chunk, slice in the next plane) per chunk and bit value.

    Chunks are small enough to fit in the CPU cache.
    """
    write_offsets = [0, len(bits) - np.count_nonzero(bits)]
    for start in range(0, len(bits), _CHUNK_BITS):
        chunk = slice(start, start + _CHUNK_BITS)
        for bit, mask in enumerate((~bits[chunk], bits[chunk])):
            [indices] = mask.nonzero()
            yield chunk, indices, slice(
                write_offsets[bit], write_offsets[bit] + len(indices)
            )
            write_offsets[bit] += len(indices)
