"""Helpers for processing Arrow batches in size-bounded slices within Spark tasks."""

from collections.abc import Callable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from onblock.functions.columns import ColumnOrName

MAX_SLICE_BYTES = 4 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Token ids as an array, and packed as little-endian uint32, the format used in training files.
TOKEN_COLUMNS = "token_ids array<int>, packed_ids binary"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to about one slice, unless the user has configured a batch size.

    Each batch is copied several times on its way to Python, and the default limit is 64 MB.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, MAX_SLICE_BYTES)


def apply_text_udf(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    return_type: pa.DataType,
    text: ColumnOrName = "text",
    slice_bytes: int = MAX_SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, treating nulls as empty strings.

    ``func`` is called once per task with an iterator of slices of the column.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filled = (
            batch.fill_null("") if batch.null_count else batch for batch in batches
        )
        slices = (
            texts[row_slice]
            for texts in filled
            for row_slice in slice_by_bytes(texts, slice_bytes)
        )
        return releasing_memory(func)(slices)

    limit_batch_bytes(SparkSession.active())
    return F.arrow_udf(process_batches, from_arrow_type(return_type))(text)


def releasing_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a task to release unused memory to the operating system when it finishes.

    Spark keeps idle Python workers for each UDF type, and each would otherwise retain its peak
    memory.
    """

    @wraps(task)
    def wrapper(*args, **kwargs) -> Iterator:
        yield from task(*args, **kwargs)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return wrapper


def slice_by_bytes(
    texts: pa.Array, target_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Split non-null texts into slices that exceed ``target_bytes`` by at most their last text."""
    return slice_by_lengths(pc.binary_length(texts).to_numpy(), target_bytes)


def slice_by_lengths(lengths: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into slices whose total length exceeds ``target_size`` by at most the last row."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(lengths)[:-1] // target_size, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(lengths)]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: the start of each element, then the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of an array of non-null strings."""
    large_binary = strings.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``values`` at ``offsets``, without copying the values."""
    byte_offsets = pa.array(offsets.astype(np.int64) * values.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_single_list_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    """Wrap all ``values`` in a single-row list array."""
    return to_list_array(values, np.array([0, len(values)]))


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the ``lists`` between each pair of consecutive ``offsets`` into one list."""
    return to_list_array(
        lists.flatten(), lengths_to_offsets(lists.value_lengths().to_numpy())[offsets]
    )


def build_token_columns(token_ids: pa.ListArray) -> dict[str, pa.Array]:
    """Build the `TOKEN_COLUMNS` arrays from lists of token ids."""
    values = token_ids.flatten().to_numpy().astype("<i4", copy=False)
    packed_ids = to_binary_array(
        values, lengths_to_offsets(token_ids.value_lengths().to_numpy())
    )
    return {"token_ids": token_ids, "packed_ids": packed_ids}
