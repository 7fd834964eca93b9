"""Byte-level BPE that encodes each distinct word in a corpus once and decodes with a lookup join.

1. Texts are split into words (pre-tokens) and dictionary-encoded per block of documents. A word's
   index in its block's dictionary is its *slot*. Even the most frequent word is shuffled only once
   per block, which prevents skew.
2. The words are exploded with their block and slot, and shuffled by word. The first occurrence of
   each word is encoded, and its token ids are joined back to the other occurrences.
3. The token ids are regrouped by block, and documents are reassembled from their stored slots.
"""

import base64
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import batched, count, islice, pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from onblock.llm.batches import (
    TOKEN_COLUMNS,
    to_list_array,
    to_single_list_array,
    concat_lists,
    limit_batch_bytes,
    lengths_to_offsets,
    releasing_memory,
    slice_by_lengths,
    slice_by_bytes,
    build_token_columns,
)
from onblock.llm.corpus import text_or_empty
from onblock.operators.joins import DEFAULT_BROADCAST_LIMIT_BYTES
from onblock.session import get_shuffle_partitions
from onblock.sources.scratch import create_scratch_folder

# The published split pattern of the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BLOCK_BYTES = 64 << 20

_PIECE_BYTES = 1 << 20
_PACK_GROUP_BATCHES = 32
_DECODE_CHUNK_IDS = 1 << 20

# A piece holds consecutive documents of a block and the words they add to the block's dictionary.
_PIECES_SCHEMA = (
    "block long, doc_ids array<long>, word_counts array<long>, slots binary, "
    "first_new_slot long, new_words array<string>"
)
_ENCODED_SLOTS_SCHEMA = "block long, slots binary, id_counts binary, ids binary"


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read each token's rank (its id) from a ``.tiktoken`` file. Every task receives a copy."""
    if Path(path).stat().st_size > DEFAULT_BROADCAST_LIMIT_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    lines = filter(None, Path(path).read_bytes().splitlines())
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def encode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Encode all matches of ``pattern`` in each text, returning ``doc_id`` and `TOKEN_COLUMNS`.

    No special tokens are used. Null or empty text produces no ids, and rows with a null or
    duplicate ``doc_id`` are encoded independently. A task holds about ``block_bytes`` of text at a
    time.
    """
    blocks = _cogroup_blocks_with_ids(docs, ranks, pattern, block_bytes)
    return blocks.applyInArrow(_reassemble_documents, f"doc_id long, {TOKEN_COLUMNS}")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Replace ``token_ids`` with a binary ``decoded`` column, keeping all rows and other columns.

    A null or empty array decodes to empty bytes; one with a null or unknown id decodes to null.

    The token table is broadcast, and each task joins its flattened ids to it in Arrow. Exploding to
    one Spark row per token would cost more than the entire encoding step.
    """
    token_table = _build_token_table(ranks)

    @F.arrow_udf("binary")
    @releasing_memory
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            slices = slice_by_lengths(
                id_lists.value_lengths().fill_null(0).to_numpy(), _DECODE_CHUNK_IDS
            )
            yield from (
                _decode_to_bytes(id_lists[row_slice], token_table)
                for row_slice in slices
            )

    return encoded.withColumn("decoded", decode_batches("token_ids")).drop("token_ids")


def round_trip(
    docs: DataFrame, ranks: dict[bytes, int], keep_ids: bool = False
) -> DataFrame:
    """Encode and decode, returning ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    If ``keep_ids`` is set, ``packed_ids`` is included too. Reassembly and decoding share one UDF,
    which avoids a second Python worker per task.
    """
    token_table = _build_token_table(ranks)

    def reassemble_and_decode(pieces: pa.Table, encoded: pa.Table) -> pa.Table:
        documents = _reassemble_documents(pieces, encoded)
        decoded = pa.chunked_array(
            [
                _decode_to_bytes(ids, token_table)
                for ids in documents["token_ids"].chunks
            ]
        )
        return documents.drop_columns("token_ids").append_column("decoded", decoded)

    return (
        _cogroup_blocks_with_ids(docs, ranks, SPLIT_PATTERN, BLOCK_BYTES)
        .applyInArrow(
            reassemble_and_decode, "doc_id long, packed_ids binary, decoded binary"
        )
        .select(
            "doc_id",
            (F.octet_length("packed_ids") / 4).cast("long").alias("n_tokens"),
            F.sha2("packed_ids", 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
            *(["packed_ids"] if keep_ids else []),
        )
    )


def _cogroup_blocks_with_ids(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str, block_bytes: int
) -> PandasCogroupedOps:
    """Cogroup each block's pieces with the token ids of its slots."""
    limit_batch_bytes(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    pretokenize = partial(_pretokenize, pattern=pattern, block_bytes=block_bytes)
    pieces = _write_bucketed_by_block(texts.mapInArrow(pretokenize, _PIECES_SCHEMA))
    words = (
        pieces.select(
            "block", "first_new_slot", F.posexplode("new_words").alias("place", "word")
        )
        .select(
            "block", (F.col("first_new_slot") + F.col("place")).alias("slot"), "word"
        )
        .repartition("word")
    )
    # Both sides of the join reuse the shuffle above.
    word_window = Window.partitionBy("word").orderBy("block", "slot")
    vocabulary = (
        words.withColumn("use", F.row_number().over(word_window))
        .where(F.col("use") == 1)
        .select("word", _apply_bpe_merges(ranks, "word").alias("ids"))
    )
    encoded = words.join(vocabulary.hint("merge"), "word").drop("word")
    ids_by_block = encoded.mapInArrow(_pack_by_block, _ENCODED_SLOTS_SCHEMA).groupBy(
        "block"
    )
    return (
        pieces.drop("first_new_slot", "new_words")
        .groupBy("block")
        .cogroup(ids_by_block)
    )


def _build_token_table(ranks: dict[bytes, int]) -> pa.RecordBatch:
    return pa.record_batch(
        {"token_id": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
    )


def _decode_to_bytes(ids: pa.ListArray, token_table: pa.RecordBatch) -> pa.Array:
    token_bytes = token_table["bytes"].take(
        pc.index_in(ids.flatten(), token_table["token_id"])
    )
    offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    return pc.binary_join(to_list_array(token_bytes, offsets), b"")


@releasing_memory
def _pretokenize(
    batches: Iterator[pa.RecordBatch], pattern: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    find_words = regex.compile(pattern).findall
    block_ids = count(TaskContext.get().partitionId() << 32)
    remaining_bytes = 0
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], min(block_bytes, _PIECE_BYTES)):
            if remaining_bytes <= 0:
                block_id, remaining_bytes, slot_by_word = (
                    next(block_ids),
                    block_bytes,
                    defaultdict(count().__next__),
                )
            piece, first_new_slot = batch[row_slice], len(slot_by_word)
            remaining_bytes -= piece.nbytes
            slots_per_doc = [
                np.fromiter(
                    map(slot_by_word.__getitem__, find_words(text, concurrent=False)),
                    np.int32,
                )
                for text in piece["text"].to_pylist()
            ]
            slots = np.concatenate(slots_per_doc)
            new_words = _renumber_new_words(slot_by_word, first_new_slot, slots)
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "doc_ids": to_single_list_array(piece["doc_id"]),
                    "word_counts": [list(map(len, slots_per_doc))],
                    "slots": [_compress_ints(slots)],
                    "first_new_slot": [first_new_slot],
                    "new_words": to_single_list_array(new_words),
                }
            )


def _renumber_new_words(
    slot_by_word: dict[str, int], first_new_slot: int, slots: np.ndarray
) -> pa.Array:
    """Sort words from ``first_new_slot`` on, updating ``slot_by_word`` and ``slots`` in place.

    Frequent words get low slots and similar words end up adjacent, so both compress better.
    """
    words = pa.array(
        list(islice(reversed(slot_by_word), len(slot_by_word) - first_new_slot))[::-1],
        pa.string(),
    )
    is_new = slots >= first_new_slot
    frequencies = np.bincount(slots[is_new] - first_new_slot)
    sort_keys = pa.record_batch(
        {"rarity": -frequencies, "length": pc.binary_length(words), "word": words}
    )
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    ).to_numpy()
    slots[is_new] = first_new_slot + np.argsort(order)[slots[is_new] - first_new_slot]
    sorted_words = words.take(order)
    slot_by_word.update(zip(sorted_words.to_pylist(), count(first_new_slot)))
    return sorted_words


def _write_bucketed_by_block(pieces: DataFrame) -> DataFrame:
    """Write the pieces bucketed by block, to keep slots stable and avoid shuffling word positions.

    Spark only reads bucketing metadata from its catalog, so a table is registered temporarily.
    """
    spark = pieces.sparkSession
    table_name = f"onblock_pieces_{uuid4().hex}"
    writer = pieces.write.bucketBy(get_shuffle_partitions(spark), "block").format(
        "parquet"
    )
    writer.saveAsTable(
        table_name,
        path=f"{create_scratch_folder(spark, 'words')}/pieces",
        compression="zstd",
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _apply_bpe_merges(ranks: dict[bytes, int], word_col: str) -> Column:
    """Encode each word as token ids by merging its byte pairs in rank order."""

    @F.arrow_udf("array<int>")
    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = tiktoken.Encoding(
            "", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        for words in batches:
            yield pa.array(
                map(encoder.encode_ordinary, words.to_pylist()), pa.list_(pa.int32())
            )

    return encode_words(word_col)


@releasing_memory
def _pack_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each block's token ids into compressed rows to reduce shuffle size."""
    for batch_group in batched(batches, _PACK_GROUP_BATCHES):
        rows = pa.concat_batches(batch_group).sort_by("block")
        block_ids, starts = np.unique(rows["block"].to_numpy(), return_index=True)
        block_groups = [
            rows[start:end] for start, end in pairwise([*starts, len(rows)])
        ]
        yield pa.record_batch(
            {
                "block": block_ids,
                "slots": [_compress_ints(group["slot"]) for group in block_groups],
                "id_counts": [
                    _compress_ints(group["ids"].value_lengths())
                    for group in block_groups
                ],
                "ids": [
                    _compress_ints(group["ids"].flatten()) for group in block_groups
                ],
            }
        )


def _reassemble_documents(pieces: pa.Table, encoded: pa.Table) -> pa.Table:
    slots, id_counts, ids = (
        np.concatenate([np.empty(0, np.int32), *map(_decompress_ints, encoded[name])])
        for name in ("slots", "id_counts", "ids")
    )
    ids_by_slot = to_list_array(ids, lengths_to_offsets(id_counts)).take(
        np.argsort(slots)
    )

    def reassemble_piece(
        doc_ids: pa.Scalar, word_counts: pa.Scalar, slots: pa.Scalar
    ) -> pa.RecordBatch:
        ids_per_word = ids_by_slot.take(_decompress_ints(slots))
        ids_per_doc = concat_lists(
            ids_per_word, lengths_to_offsets(word_counts.values.to_numpy())
        )
        return pa.record_batch(
            {"doc_id": doc_ids.values, **build_token_columns(ids_per_doc)}
        )

    columns = pieces.select(["doc_ids", "word_counts", "slots"]).columns
    return pa.Table.from_batches(map(reassemble_piece, *columns))


def _compress_ints(values: np.ndarray | pa.Array) -> bytes:
    """Encode integers as varints, group their bytes by position and compress them with zstd."""
    remaining = np.asarray(values, np.int32)
    byte_planes = [len(values).to_bytes(4)]
    while len(remaining):
        has_continuation = remaining > 0x7F
        byte_planes.append(
            (remaining & 0x7F | has_continuation << 7).astype(np.uint8).tobytes()
        )
        remaining = remaining.compress(has_continuation) >> 7
    return zstandard.compress(b"".join(byte_planes), 1)


def _decompress_ints(compressed: pa.Scalar) -> np.ndarray:
    def decode_varints(byte_planes: np.ndarray, length: int) -> np.ndarray:
        values = byte_planes[:length] & np.int32(0x7F)
        multibyte_indices = np.flatnonzero(byte_planes[:length] > 0x7F)
        if len(multibyte_indices):
            values[multibyte_indices] |= (
                decode_varints(byte_planes[length:], len(multibyte_indices)) << 7
            )
        return values

    data = zstandard.decompress(compressed.as_py())
    return decode_varints(np.frombuffer(data, np.uint8)[4:], int.from_bytes(data[:4]))
