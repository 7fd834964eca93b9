"""Store a tokenised corpus as wavelet matrices, with one compressed file per shard.

``<folder>/shards`` contains one zstd Parquet file per shard. Each file has a single row with the
bit-planes, document ids and document offsets, so it can be read and searched independently. Spark
commits the files, so an executor failure leaves no partial output. ``<folder>/starts`` is written
last and records each shard's start offset in the global token sequence.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onblock.llm.batches import (
    MAX_SLICE_BYTES,
    to_binary_array,
    to_single_list_array,
    lengths_to_offsets,
    slice_by_bytes,
)
from onblock.llm.corpus import text_or_empty
from onblock.llm.encoders import Encoder, read_tokenizer, broadcast_encoder
from onblock.llm.offsets import with_offset
from onblock.llm.wavelet import WaveletMatrix
from onblock.operators.joins import broadcast_if_small
from onblock.sources.scratch import ScratchSpace

SHARD_TOKENS = 1 << 21

SHARD_SCHEMA = "shard long, n_tokens long, doc_ids array<long>, offsets array<long>, planes array<binary>"
SHARD_RANGES_SCHEMA = "shard long, start long, end long"


class _Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenise documents in ``doc_id`` order and write them as shards to a new ``folder``.

    ``end_id`` is appended to each document, so null or empty text yields only that token. A shard
    contains whole documents and is flushed once it reaches ``shard_tokens``. No rows are dropped:
    null ids sort first, and duplicate ids are ordered by a hash of the text.
    """
    spark = docs.sparkSession
    sort_keys = ["doc_id", F.xxhash64("text")]
    encoder = broadcast_encoder(spark, read_tokenizer(tokenizer_path))
    build_shards = partial(
        _build_shards, encoder=encoder, end_id=end_id, shard_tokens=shard_tokens
    )
    (
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(build_shards, SHARD_SCHEMA)
        .write.option("maxRecordsPerFile", 1)
        .parquet(f"{folder}/shards", compression="zstd")
    )
    shard_sizes = (
        spark.read.schema(SHARD_SCHEMA)
        .parquet(f"{folder}/shards")
        .select("shard", "n_tokens")
    )
    start, size = F.col("offset"), F.col("n_tokens")
    with ScratchSpace(spark) as scratch:
        shard_offsets = with_offset(
            scratch.store(shard_sizes), size, ["shard"], scratch
        )
        shard_ranges = shard_offsets.select(
            "shard", start.alias("start"), (start + size).alias("end")
        )
        shard_ranges.write.parquet(f"{folder}/starts")


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with its ``doc_id``, global ``start`` offset and ``n_tokens``.

    ``packed_ids`` contains the token ids as little-endian unsigned 32-bit integers.
    """

    def decode_documents(shard: _Shard) -> dict:
        return {
            "doc_id": shard.doc_ids,
            "start": shard.start + shard.offsets[:-1],
            "n_tokens": np.diff(shard.offsets),
            "packed_ids": to_binary_array(
                shard.matrix.decode().astype("<u4"), shard.offsets
            ),
        }

    schema = "doc_id long, start long, n_tokens long, packed_ids binary"
    return _query_shards(_read_shards(spark, folder), decode_documents, schema)


def count_token(spark: SparkSession, folder: str, token_id: int) -> DataFrame:
    """Count a token in each document that contains it, using rank queries instead of decoding."""

    def count_per_document(shard: _Shard) -> dict:
        counts = shard.matrix.count(token_id, shard.offsets)
        return {"doc_id": shard.doc_ids.filter(counts > 0), "count": counts[counts > 0]}

    return _query_shards(
        _read_shards(spark, folder), count_per_document, "doc_id long, count long"
    )


def find_token(spark: SparkSession, folder: str, token_id: int) -> DataFrame:
    """Find each global ``position`` of a token and its ``doc_id``, using select queries."""

    def find_occurrences(shard: _Shard) -> dict:
        local_positions = shard.matrix.occurrences(token_id)
        doc_indices = np.searchsorted(shard.offsets, local_positions, "right") - 1
        return {
            "position": shard.start + local_positions,
            "doc_id": shard.doc_ids.take(doc_indices),
        }

    return _query_shards(
        _read_shards(spark, folder), find_occurrences, "position long, doc_id long"
    )


def get_tokens_at(
    spark: SparkSession, folder: str, positions: Sequence[int]
) -> DataFrame:
    """Return the ``token_id`` at each distinct global ``position``, skipping any out of range."""
    unique_positions = np.unique(np.array(positions, np.int64))

    def lookup_tokens(shard: _Shard) -> dict:
        in_shard = unique_positions[
            (unique_positions >= shard.start)
            & (unique_positions < shard.start + shard.matrix.length)
        ]
        return {
            "position": in_shard,
            "token_id": shard.matrix.access(in_shard - shard.start),
        }

    contains_position = F.exists(
        F.lit(unique_positions),
        lambda pos: (F.col("start") <= pos) & (pos < F.col("end")),
    )
    return _query_shards(
        _read_shards(spark, folder).filter(contains_position),
        lookup_tokens,
        "position long, token_id long",
    )


def _build_shards(
    batches: Iterator[pa.RecordBatch],
    encoder: Callable[[], Encoder],
    end_id: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenise a partition and yield one row per shard.

    Documents are range-partitioned, so prefixing shard ids with the partition id preserves order.
    """
    shard_id = TaskContext.get().partitionId() << 32
    doc_ids, token_ids, token_count = [], [], 0
    for batch in batches:
        for row_slice in slice_by_bytes(
            batch["text"], min(2 * shard_tokens, MAX_SLICE_BYTES)
        ):
            doc_ids.append(batch["doc_id"][row_slice])
            token_ids.append(encoder().encode(batch["text"][row_slice]))
            token_count += len(token_ids[-1].values) + len(token_ids[-1])
            if token_count >= shard_tokens:
                yield _build_shard_row(
                    shard_id,
                    pa.concat_arrays(doc_ids),
                    pa.concat_arrays(token_ids),
                    end_id,
                )
                shard_id = shard_id + 1
                doc_ids = []
                token_ids = []
                token_count = 0
    if token_count:
        yield _build_shard_row(
            shard_id, pa.concat_arrays(doc_ids), pa.concat_arrays(token_ids), end_id
        )


def _build_shard_row(
    shard_id: int, doc_ids: pa.Array, token_ids: pa.ListArray, end_id: int
) -> pa.RecordBatch:
    lengths = token_ids.value_lengths().to_numpy()
    matrix = WaveletMatrix.of(
        np.insert(token_ids.flatten().to_numpy(), np.cumsum(lengths), end_id)
    )
    return pa.record_batch(
        {
            "shard": [shard_id],
            "n_tokens": [matrix.length],
            "doc_ids": to_single_list_array(doc_ids),
            "offsets": to_single_list_array(lengths_to_offsets(lengths + 1)),
            "planes": [[plane.packed for plane in matrix.planes]],
        }
    )


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    shard_ranges = broadcast_if_small(
        spark.read.schema(SHARD_RANGES_SCHEMA).parquet(f"{folder}/starts")
    )
    return (
        spark.read.schema(SHARD_SCHEMA)
        .parquet(f"{folder}/shards")
        .join(shard_ranges, "shard")
    )


def _query_shards(
    shards: DataFrame, query_fn: Callable[[_Shard], dict], schema: str
) -> DataFrame:
    def query_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                matrix = WaveletMatrix(row["planes"].as_py(), row["n_tokens"].as_py())
                offsets = row["offsets"].values.to_numpy()
                shard = _Shard(
                    row["start"].as_py(), row["doc_ids"].values, offsets, matrix
                )
                yield pa.record_batch(query_fn(shard))

    return shards.mapInArrow(query_partition, schema)
