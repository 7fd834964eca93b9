"""Cached token counting that avoids re-encoding the same content with the same tokenizer.

The cache is a Parquet table keyed by digests of the normalised content and the tokenizer version.
Only digests are shuffled to find cache misses; one text is then fetched for each miss.
"""

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onblock.llm.batches import apply_text_udf
from onblock.llm.corpus import doc_key, text_or_empty
from onblock.llm.encoders import (
    TokenizerFile,
    read_tokenizer,
    broadcast_encoder,
    version_digest,
)
from onblock.operators.joins import LookupTable, join_salted
from onblock.sources import files
from onblock.sources.scratch import ScratchSpace, materialize_with_metrics

CACHE_SCHEMA = "content_digest binary, n_tokens long, tokenizer_digest string"


def count_tokens(
    docs: DataFrame, tokenizer_path: str | Path, cache_folder: str
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 text length (``n_bytes``) and token count (``n_tokens``).

    Missing counts are appended to ``cache_folder`` before this returns. Duplicate cache entries from
    failed or concurrent runs are harmless. Null text is treated as empty and has no tokens. Rows
    with a null or duplicate ``doc_id`` each get the count for their own text.
    """
    spark = docs.sparkSession
    tokenizer = read_tokenizer(tokenizer_path)
    files.make_folder(spark, cache_folder)
    doc_digests, metrics = materialize_with_metrics(
        docs.select(
            "doc_id",
            doc_key().alias("doc_key"),
            F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
            _content_digest(tokenizer),
        ),
        rows=F.count("*"),
    )
    distinct_digests = doc_digests.groupBy("content_digest").agg(
        F.min("doc_key").alias("doc_key")
    )
    uncached = distinct_digests.join(
        _read_cached_counts(spark, cache_folder, tokenizer),
        "content_digest",
        "left_anti",
    )
    with ScratchSpace(spark) as scratch:
        cache_misses = LookupTable.of(uncached.select("doc_key"), scratch)
        if cache_misses.count:
            texts = _select_uncached_texts(
                cache_misses, docs, doc_digests, metrics["rows"]
            )
            _append_counts_to_cache(texts, cache_folder, tokenizer)
    cached_counts = _read_cached_counts(spark, cache_folder, tokenizer).distinct()
    with_counts = join_salted(
        doc_digests.drop("doc_key"), cached_counts, "content_digest"
    )
    return with_counts.select("doc_id", "n_bytes", "n_tokens")


def _content_digest(tokenizer: TokenizerFile) -> Column:
    """Hash the text, normalising it only in ways that cannot change this tokenizer's token count."""
    text = text_or_empty()
    if tokenizer.squeezes_space:
        text = F.regexp_replace(text, r"\s(?:\s+|(?<! ))", " ")
    return F.unhex(F.sha2(text, 256)).alias("content_digest")


def _read_cached_counts(
    spark: SparkSession, folder: str, tokenizer: TokenizerFile
) -> DataFrame:
    entries = spark.read.schema(CACHE_SCHEMA).parquet(folder)
    tokenizer_entries = entries.filter(
        F.col("tokenizer_digest") == version_digest(tokenizer)
    )
    return tokenizer_entries.drop("tokenizer_digest")


def _select_uncached_texts(
    cache_misses: LookupTable, docs: DataFrame, doc_digests: DataFrame, num_rows: int
) -> DataFrame:
    """Select uncached texts using the smaller key set: the misses or, for a cold cache, their complement."""
    texts = docs.select(doc_key().alias("doc_key"), "text")
    if 2 * cache_misses.count <= num_rows:
        return texts.join(cache_misses.hinted(), "doc_key", "left_semi")
    excluded_keys = (
        doc_digests.select("doc_key")
        .distinct()
        .join(cache_misses.rows, "doc_key", "left_anti")
    )
    return texts.join(
        LookupTable.of(excluded_keys, cache_misses.scratch).hinted(),
        "doc_key",
        "left_anti",
    )


def _append_counts_to_cache(
    texts: DataFrame, folder: str, tokenizer: TokenizerFile
) -> None:
    get_encoder = broadcast_encoder(texts.sparkSession, tokenizer)

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            get_encoder().encode(batch).value_lengths().cast(pa.int64())
            for batch in batches
        )

    n_tokens = apply_text_udf(count_batch_tokens, pa.int64()).alias("n_tokens")
    entries = texts.select(_content_digest(tokenizer), n_tokens).distinct()
    entries.write.parquet(
        f"{folder}/tokenizer_digest={version_digest(tokenizer)}", mode="append"
    )
