"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last return documents and pass extra columns through unchanged. Text is never
truncated, null ``doc_id`` values are preserved, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onblock.llm import byte_bpe, corpus
from onblock.llm.decontamination import drop_contaminated
from onblock.llm.language_id import (
    is_held_out,
    filter_by_language_score,
    train_language_model,
)
from onblock.llm.secret_scan import redact_secrets
from onblock.llm.simhash import drop_near_duplicates
from onblock.sources.scratch import materialize, passes


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or no confident match to a trained language.

    Null and empty texts are dropped. A null ``lang`` only excludes a row from training, but if
    every ``lang`` is null, no language is learned and all rows are dropped. Duplicate rows are
    either all kept or all dropped.
    """
    return filter_by_language_score(
        docs, train_language_model(docs.filter(~is_held_out()))
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each near-duplicate group.

    Null IDs sort last. Exact duplicates collapse to one row, and null and blank texts form a
    single group.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Null and empty texts are kept, and an empty benchmark drops nothing. Duplicate rows are either
    all kept or all dropped.
    """
    return drop_contaminated(docs, corpus.read_benchmark(spark, sf_dir))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``.

    No rows are dropped. Null text stays null and gets a null ``n_chars``.
    """
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token IDs, with digests of the IDs and the decoded text.

    Produces one row per input row, including duplicates. Null or empty text has no tokens.
    """
    ranks = byte_bpe.read_ranks(corpus.tokenizer_path("byte_bpe_50k.tiktoken"))
    return byte_bpe.round_trip(docs, ranks, keep_ids=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("secret_scan", mask_secrets),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = corpus.read_documents(spark, sf_dir)
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with passes(spark) as scratch_spaces:
        for stage, scratch in zip(cleaning_stages, scratch_spaces):
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
