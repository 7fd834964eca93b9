"""Near-duplicate detection with SimHash, which gives similar texts fingerprints that differ in few bits.

Grouping reads the texts once and never shuffles them. Fingerprints are deduplicated before the
search, so each is searched only once regardless of how many copies of a text exist.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onblock.llm.batches import apply_text_udf
from onblock.llm.components import find_connected_components
from onblock.llm.corpus import doc_key, exclude_documents
from onblock.llm.pivots import CELL_SIZE, link_close_fingerprints
from onblock.operators.joins import LookupTable, join_skew_aware
from onblock.sources.scratch import ScratchSpace, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 16


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``doc_key``, 64-bit ``fingerprint`` and near-duplicate group.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the smallest
    ``doc_id`` in the connected component, and ``first_key`` is that document's ``doc_key``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle forms a
    single shingle. Null and blank texts have fingerprint 0 and are linked normally. Rows are linked
    by text only, regardless of shared IDs. A null ``doc_id`` sorts last.
    """

    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            encoded = texts.cast(pa.binary()).to_pylist()
            yield pa.array(
                [_compute_simhash(text, shingle_words) for text in encoded], pa.int64()
            )

    fingerprint_col = apply_text_udf(compute_fingerprints, pa.int64()).alias(
        "fingerprint"
    )
    doc_fingerprints = materialize(
        docs.select("doc_id", doc_key().alias("doc_key"), fingerprint_col)
    )
    return group_fingerprints(doc_fingerprints, max_distance, cell_size)


def group_fingerprints(
    doc_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Group near-duplicates in a materialized table of ``doc_id``, ``doc_key`` and ``fingerprint``.

    See `find_near_duplicate_groups` for the output columns.
    """
    with ScratchSpace(doc_fingerprints.sparkSession) as scratch:
        distinct_fingerprints = scratch.store(
            doc_fingerprints.groupBy("fingerprint").agg(
                F.min(F.struct(F.isnull("doc_id"), "doc_id", "doc_key")).alias("first"),
                F.count("*").alias("count"),
            )
        )
        edges = link_close_fingerprints(
            distinct_fingerprints, max_distance, scratch, cell_size=cell_size
        )
        roots = find_connected_components(edges, scratch).withColumnRenamed(
            "node", "fingerprint"
        )
        with_roots = distinct_fingerprints.join(roots, "fingerprint", "left")
        members = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
        duplicate_groups = (
            members.groupBy("root")
            .agg(F.min("first").alias("first"), F.sum("count").alias("count"))
            .filter(F.col("count") > 1)
            .select("root", "first.doc_id", "first.doc_key")
            .toDF("root", "component_id", "first_key")
        )
        canonical_docs = LookupTable.of(duplicate_groups, scratch)
        group_lookup = LookupTable.of(
            join_skew_aware(
                members.select("fingerprint", "root"), canonical_docs, "root"
            )
        )
    return join_skew_aware(
        doc_fingerprints, group_lookup, "fingerprint", "left"
    ).select(
        *doc_fingerprints.columns,
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("first_key", "doc_key").alias("first_key"),
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the first document of each group from `find_near_duplicate_groups`, with all its columns.

    Among rows with the same ``doc_id`` and ``text``, an arbitrary one is kept. The documents are
    shuffled once if the set of keys to drop is too large to broadcast.
    """
    is_canonical = F.col("doc_key") == F.col("first_key")
    has_duplicates = F.col("count") > 1
    key_counts = (
        find_near_duplicate_groups(docs, **options)
        .groupBy("doc_key", "first_key")
        .count()
    )
    excluded_keys = materialize(key_counts.filter(~is_canonical | has_duplicates))
    unique_docs = exclude_documents(docs, excluded_keys)
    duplicate_canonical_keys = LookupTable.of(
        excluded_keys.filter(is_canonical).select("doc_key")
    )
    if not duplicate_canonical_keys.count:
        return unique_docs
    keyed_docs = docs.select(doc_key().alias("doc_key"), F.struct("*").alias("row"))
    deduplicated = keyed_docs.join(
        duplicate_canonical_keys.hinted(), "doc_key"
    ).dropDuplicates(["doc_key"])
    return unique_docs.union(deduplicated.select("row.*"))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hash_bytes = np.fromiter(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hash_bytes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hash_bytes[start : start + _SHINGLE_BATCH_SIZE])
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hash_bytes)).view("<i8")[0])
