"""Queries that run each operator on the full corpus in ``data_dir``, reducing long outputs to digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onblock.llm import byte_bpe, corpus, personal_data, secret_scan
from onblock.llm.decontamination import find_contamination
from onblock.llm.language_id import (
    identify_languages,
    is_held_out,
    train_language_model,
)
from onblock.llm.neighbours import build_index, search_index
from onblock.llm.sharding import shard_documents
from onblock.llm.simhash import find_near_duplicate_groups
from onblock.llm.spans import summarize_spans
from onblock.llm.token_counts import count_tokens
from onblock.llm.token_shards import read_token_shards, write_token_shards
from onblock.sources.scratch import create_scratch_folder

CONTEXT_TOKENS = 2048
QUERY_ID_MODULUS = 20
NUM_NEIGHBOURS = 20


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in every document."""
    findings = secret_scan.find_secrets(corpus.read_documents(spark, data_dir))
    return summarize_spans(findings, secret_scan.BASE_KINDS)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarize the matching items."""
    docs = corpus.read_documents(spark, data_dir)
    items = corpus.read_benchmark(spark, data_dir)
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 80% of the corpus and predict every document's language."""
    docs = corpus.read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition documents into 16 shards of similar byte size, co-locating exact duplicates."""
    return shard_documents(corpus.read_documents(spark, data_dir)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def cached_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document using a new cache, and flag documents over the context length."""
    counts = count_tokens(
        corpus.read_documents(spark, data_dir),
        corpus.tokenizer_path("word_bpe_49k.json"),
        create_scratch_folder(spark, "token-counts"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest ``doc_id`` in its near-duplicate group."""
    return find_near_duplicate_groups(corpus.read_documents(spark, data_dir)).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def wavelet_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, and read back each document's position and checksum."""
    folder = create_scratch_folder(spark, "tokens")
    tokenizer_path = corpus.tokenizer_path("byte_bpe_50k.json")
    write_token_shards(corpus.read_documents(spark, data_dir), folder, tokenizer_path)
    tokenized_docs = read_token_shards(spark, folder)
    return tokenized_docs.withColumn("ids_crc32", F.crc32("packed_ids")).drop(
        "packed_ids"
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate personal data and its indicator terms in every document."""
    findings = personal_data.find_personal_data(corpus.read_documents(spark, data_dir))
    return summarize_spans(findings, personal_data.BASE_KINDS)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings, and find the 20 nearest neighbours of those with an ID divisible by 20."""
    vectors = corpus.read_embeddings(spark, data_dir)
    query_vectors = vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return search_index(build_index(vectors), query_vectors, NUM_NEIGHBOURS)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of both results."""
    ranks = byte_bpe.read_ranks(corpus.tokenizer_path("byte_bpe_50k.tiktoken"))
    return byte_bpe.round_trip(corpus.read_documents(spark, data_dir), ranks)
